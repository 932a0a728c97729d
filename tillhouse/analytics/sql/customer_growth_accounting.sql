WITH months AS {customer_months},
moves AS (
    SELECT coalesce(m.month, (p.month + INTERVAL 1 MONTH)::DATE) AS month, m.amount,
        CASE WHEN m.month IS NULL THEN 'lapsed' WHEN p.month NOTNULL THEN 'retained'
            WHEN m.month = m.cohort_month THEN 'new' ELSE 'reactivated' END AS move
    FROM months m FULL JOIN months p ON p.customer_key = m.customer_key AND p.month + INTERVAL 1 MONTH = m.month
)
SELECT month, count(amount) AS active_customers, count(*) FILTER (move = 'new') AS new_customers,
    count(*) FILTER (move = 'retained') AS retained_customers,
    count(*) FILTER (move = 'reactivated') AS reactivated_customers,
        count(*) FILTER (move = 'lapsed') AS lapsed_customers,
    coalesce(sum(amount) FILTER (move = 'new'), 0)::DOUBLE AS new_revenue,
    coalesce(sum(amount) FILTER (move != 'new'), 0)::DOUBLE AS returning_revenue
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM months)
LEFT JOIN moves USING (month) GROUP BY month
