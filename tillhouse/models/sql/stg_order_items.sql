SELECT id AS order_item_key, order_id AS order_key, user_id AS customer_key, product_id AS product_key,
    inventory_item_id, status AS item_status, sale_price::DOUBLE AS sale_price, created_at AS item_created_at,
    created_at::DATE AS order_date, shipped_at, delivered_at, returned_at
FROM raw_order_items
