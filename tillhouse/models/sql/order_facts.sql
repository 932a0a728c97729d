SELECT o.order_id AS order_key, o.user_id AS customer_key, o.created_at::DATE AS order_date, o.status AS order_status,
    o.num_of_item AS num_items, o.shipped_at, o.delivered_at, o.returned_at, lines.* EXCLUDE (order_key)
FROM raw_orders o
LEFT JOIN (
    SELECT order_key, count(*) AS item_count, sum(sale_price) AS total_revenue,
        sum(gross_margin) AS total_gross_margin, count(returned_at) AS returned_item_count
    FROM {item_facts} GROUP BY ALL
) lines ON lines.order_key = o.order_id
