WITH ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(amount) OVER w AS running, sum(amount) OVER () AS whole
    FROM (SELECT product_key, sum(sale_price) AS amount FROM {item_facts} WHERE product_key NOTNULL GROUP BY ALL)
    WHERE amount > 0 WINDOW w AS (ORDER BY amount DESC, product_key)
)
SELECT product_key, amount::DOUBLE AS revenue, revenue_rank, running::DOUBLE / whole AS cumulative_share,
    CASE WHEN (running - amount) * 5 < whole * 4 THEN 'A' WHEN (running - amount) * 20 < whole * 19 THEN 'B'
        ELSE 'C' END
        AS abc_class
FROM ranked
