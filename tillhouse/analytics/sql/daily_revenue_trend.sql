WITH facts AS {item_facts},
days AS (
    SELECT d, count(DISTINCT order_key) AS order_count, count(order_key) AS units,
        coalesce(sum(sale_price), 0) AS amount
    FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d FROM facts)
    LEFT JOIN facts ON order_date = d GROUP BY d
)
SELECT d AS order_date, order_count, units, amount::DOUBLE AS revenue,
    (sum(amount) OVER (ORDER BY d ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (sum(amount) OVER (ORDER BY d ROWS 27 PRECEDING))::DOUBLE AS revenue_28d,
    (sum(amount) OVER (PARTITION BY year(d) ORDER BY d))::DOUBLE AS revenue_ytd
FROM days
