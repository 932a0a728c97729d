WITH observed AS (
    SELECT unnest([created_at, shipped_at, delivered_at])::DATE AS d FROM raw_order_items
    UNION SELECT created_at::DATE FROM raw_orders
),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM observed)
SELECT d AS date_key, d AS calendar_date, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
    monthname(d) AS month_name, day(d) AS day_of_month, dayofweek(d) + 1 AS day_of_week, dayname(d)[:3] AS day_name,
    isodow(d) >= 6 AS is_weekend, EXISTS (SELECT 1 FROM observed o WHERE o.d = days.d) AS is_observed
FROM days
