SELECT order_id AS order_key, user_id AS customer_key, status AS order_status, num_of_item AS num_items,
    created_at AS order_created_at, created_at::DATE AS order_date, shipped_at, delivered_at, returned_at
FROM raw_orders
