SELECT *, date_diff('microsecond', latest_created_at, TIMESTAMP '2025-01-29') / 3.6e9 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 168 THEN 'error' WHEN age_hours > 24 THEN 'warn'
        ELSE 'pass' END AS status
FROM (
    SELECT 'raw_users' AS source, max(created_at) AS latest_created_at FROM raw_users
    UNION ALL SELECT 'raw_orders', max(created_at) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', max(created_at) FROM raw_order_items
)
