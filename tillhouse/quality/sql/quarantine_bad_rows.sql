WITH users AS (
    SELECT id, count(*) AS n,
        CASE WHEN count(DISTINCT t) > 1 THEN 'conflict' WHEN min(gender) NOT IN ('M', 'F')
            THEN 'bad_value' END AS reason
    FROM raw_users t GROUP BY id
),
products AS (SELECT id, count(*) AS n, if(count(DISTINCT t) > 1, 'conflict', NULL) AS reason
    FROM raw_products t GROUP BY id),
headers AS (
    SELECT order_id AS id, count(*) AS n, CASE
        WHEN count(DISTINCT t) > 1 THEN 'conflict'
        WHEN min(user_id) IS NULL THEN 'missing_value'
        WHEN min(status) NOT IN ('Complete', 'Processing', 'Shipped', 'Cancelled', 'Returned') THEN 'bad_value'
        WHEN min(user_id) NOT IN (SELECT u.id FROM users u WHERE u.reason IS NULL) THEN 'orphan' END AS reason
    FROM raw_orders t GROUP BY order_id
),
items AS (
    SELECT id, count(*) AS n, CASE
        WHEN count(DISTINCT t) > 1 THEN 'conflict'
        WHEN bool_or(order_id IS NULL OR user_id IS NULL OR product_id IS NULL OR sale_price IS NULL)
            THEN 'missing_value'
        WHEN min(order_id) NOT IN (SELECT h.id FROM headers h WHERE h.reason IS NULL)
            OR min(product_id) NOT IN (SELECT p.id FROM products p WHERE p.reason IS NULL) THEN 'orphan' END AS reason
    FROM raw_order_items t GROUP BY id
)
SELECT source, id AS row_key, reason, n AS row_count FROM (
    SELECT 'raw_users' AS source, * FROM users UNION ALL SELECT 'raw_products', * FROM products
    UNION ALL SELECT 'raw_orders', * FROM headers UNION ALL SELECT 'raw_order_items', * FROM items
) WHERE reason NOTNULL
