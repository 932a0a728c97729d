SELECT 'stg_orders' AS model, 'customer_key' AS column_name, order_id AS row_key, created_at
FROM raw_orders WHERE user_id IS NULL
UNION ALL SELECT 'stg_order_items', 'order_key', id, created_at FROM raw_order_items WHERE order_id IS NULL
UNION ALL SELECT 'stg_order_items', 'product_key', id, created_at FROM raw_order_items WHERE product_id IS NULL
UNION ALL SELECT 'stg_order_items', 'customer_key', id, created_at FROM raw_order_items WHERE user_id IS NULL
