WITH purchases AS (
    SELECT DISTINCT user_id, created_at::DATE AS d FROM raw_orders WHERE user_id NOTNULL AND created_at NOTNULL
)
SELECT calendar_date, count(DISTINCT user_id) FILTER (d = calendar_date) AS buyers_1d,
    count(DISTINCT user_id) FILTER (d > calendar_date - 7) AS buyers_7d,
    count(DISTINCT user_id) FILTER (d > calendar_date - 30) AS buyers_30d, count(DISTINCT user_id) AS buyers_365d
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS calendar_date FROM purchases)
LEFT JOIN purchases ON d BETWEEN calendar_date - 364 AND calendar_date GROUP BY ALL
