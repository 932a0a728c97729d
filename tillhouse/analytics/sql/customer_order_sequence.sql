SELECT customer_key, order_key, ordered_at, amount::DOUBLE AS order_value, row_number() OVER w AS order_no,
    ordered_at::DATE - lag(ordered_at::DATE) OVER w AS days_since_previous,
        (sum(amount) OVER w)::DOUBLE AS running_value
FROM (
    SELECT customer_key, order_key, min(item_created_at) AS ordered_at, coalesce(sum(sale_price), 0) AS amount
    FROM {item_facts} WHERE customer_key NOTNULL AND item_created_at NOTNULL GROUP BY ALL
) WINDOW w AS (PARTITION BY customer_key ORDER BY ordered_at, order_key)
