WITH headers AS (SELECT order_id, max(num_of_item) AS declared_units FROM raw_orders GROUP BY ALL),
units AS (SELECT order_id, count(DISTINCT id) AS n FROM raw_order_items GROUP BY ALL),
buyers AS (
    SELECT order_id, count(user_id) AS customers
    FROM (SELECT order_id, user_id FROM raw_orders UNION SELECT order_id, user_id FROM raw_order_items)
    WHERE order_id NOTNULL GROUP BY ALL
)
SELECT b.order_id AS order_key,
    CASE WHEN h.order_id IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_items'
        WHEN declared_units != n THEN 'count_differs' WHEN customers > 1 THEN 'customer_differs' END AS issue,
    declared_units, coalesce(n, 0) AS item_units, customers
FROM buyers b LEFT JOIN headers h ON h.order_id = b.order_id LEFT JOIN units u ON u.order_id = b.order_id
WHERE issue NOTNULL
