SELECT *, min(month) OVER (PARTITION BY customer_key) AS cohort_month FROM (
    SELECT customer_key, date_trunc('month', order_date)::DATE AS month, coalesce(sum(sale_price), 0) AS amount
    FROM {item_facts} WHERE customer_key NOTNULL AND order_date NOTNULL GROUP BY ALL
)
