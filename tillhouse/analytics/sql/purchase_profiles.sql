SELECT customer_key, DATE '2025-01-01' - max(order_date) AS recency_days, count(DISTINCT order_key) AS order_count,
    coalesce(sum(sale_price), 0)::DOUBLE AS spend
FROM {item_facts} WHERE customer_key NOTNULL AND order_date < '2025-01-01' GROUP BY ALL
