WITH months AS (
    SELECT department, category, date_trunc('month', order_date)::DATE AS month, coalesce(sum(sale_price), 0) AS amount
    FROM {item_facts} WHERE order_date NOTNULL GROUP BY ALL
)
SELECT m.department, m.category, m.month, m.amount::DOUBLE AS revenue,
    p.amount::DOUBLE AS previous_revenue, y.amount::DOUBLE AS last_year_revenue,
    if(p.amount > 0, (m.amount - p.amount)::DOUBLE / p.amount, NULL) AS month_growth,
    if(y.amount > 0, (m.amount - y.amount)::DOUBLE / y.amount, NULL) AS year_growth,
    if(sum(m.amount) OVER w > 0, m.amount::DOUBLE / sum(m.amount) OVER w, NULL) AS department_share
FROM months m
LEFT JOIN months p ON p.department IS NOT DISTINCT FROM m.department AND p.category IS NOT DISTINCT FROM m.category
    AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.department IS NOT DISTINCT FROM m.department AND y.category IS NOT DISTINCT FROM m.category
    AND y.month = m.month - INTERVAL 12 MONTH
WINDOW w AS (PARTITION BY m.department, m.month)
