WITH facts AS {item_facts}
SELECT unnest(['stg_orders', 'fct_orders']) AS model, 'customer_key' AS column_name, order_id AS row_key,
    user_id AS missing_value
FROM raw_orders WHERE user_id NOTNULL AND user_id NOT IN (SELECT id FROM raw_users)
UNION ALL SELECT 'stg_order_items', 'order_key', id, order_id
FROM raw_order_items WHERE order_id NOTNULL AND order_id NOT IN (SELECT order_id FROM raw_orders)
UNION ALL SELECT 'fct_order_items', 'order_key', order_item_key, order_key
FROM facts WHERE order_key NOT IN (SELECT order_id FROM raw_orders)
UNION ALL SELECT 'fct_order_items', 'product_key', order_item_key, product_key
FROM facts WHERE product_key NOTNULL AND product_key NOT IN (SELECT id FROM raw_products)
