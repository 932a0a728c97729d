SELECT 'stg_orders' AS model, 'order_status' AS column_name, status AS value, count(*) AS row_count
FROM raw_orders WHERE status NOT IN ('Complete', 'Processing', 'Shipped', 'Cancelled', 'Returned') GROUP BY status
UNION ALL
SELECT 'dim_customers', 'gender', gender, count(*) FROM raw_users WHERE gender NOT IN ('M', 'F') GROUP BY gender
