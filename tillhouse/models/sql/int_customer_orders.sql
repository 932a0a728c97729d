SELECT user_id AS customer_key, count(DISTINCT order_id) AS lifetime_order_count, count(*) AS lifetime_units,
    sum(sale_price)::DOUBLE AS lifetime_order_value,
    min(created_at)::DATE AS first_order_date, max(created_at)::DATE AS most_recent_order_date
FROM raw_order_items GROUP BY ALL
