WITH deliveries AS (
    SELECT batch_no, max(changed_at)::DATE AS delivered_on, count(*) AS changes, count(created_at) AS n,
        list_sort(list(created_at::DATE), 'DESC', 'NULLS LAST') AS days
    FROM (SELECT DISTINCT * FROM order_item_feed) GROUP BY ALL
),
reaches AS (
    SELECT *, days[(n + 1) // 2] AS p50_first_day, days[(9 * n + 9) // 10] AS p90_first_day,
        days[(99 * n + 99) // 100] AS p99_first_day, days[n] AS first_day, days[1] AS last_day
    FROM deliveries
)
SELECT batch_no, delivered_on, changes, n AS dated_changes,
    delivered_on - p50_first_day AS p50_days, delivered_on - p90_first_day AS p90_days,
    delivered_on - p99_first_day AS p99_days, delivered_on - first_day AS max_days,
    p50_first_day, p90_first_day, p99_first_day, first_day, last_day
FROM reaches
