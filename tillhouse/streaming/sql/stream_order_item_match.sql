SELECT i.id AS order_item_key, order_id AS order_key, i.user_id AS customer_key, i.product_id AS product_key,
    i.created_at AS item_created_at, i.sale_price::DOUBLE AS sale_price, o.status AS order_status,
    o.created_at AS order_created_at
FROM raw_order_items i JOIN raw_orders o USING (order_id)
WHERE i.created_at BETWEEN o.created_at - INTERVAL 6 HOUR AND o.created_at + INTERVAL 72 HOUR
