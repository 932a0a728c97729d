WITH months AS {customer_months},
sizes AS (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM months GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_size, count(*) AS active_customers,
    count(*) / cohort_size AS retention, sum(amount)::DOUBLE AS revenue,
    (sum(sum(amount)) OVER (PARTITION BY cohort_month ORDER BY month))::DOUBLE / cohort_size AS value_per_customer
FROM months JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
