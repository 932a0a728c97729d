WITH signups AS (
    SELECT s.*, min(item_created_at) < s.created_at + INTERVAL 30 DAY AS converted, sum(sale_price) AS amount
    FROM (SELECT DISTINCT id, traffic_source, created_at FROM raw_users WHERE created_at NOTNULL) s
    LEFT JOIN {item_facts}
        ON customer_key = s.id AND item_created_at >= s.created_at AND item_created_at < s.created_at + INTERVAL 90 DAY
    GROUP BY s.id, s.traffic_source, s.created_at
)
SELECT traffic_source, date_trunc('month', created_at)::DATE AS signup_month, count(*) AS signups,
    count(*) FILTER (converted) AS converted_30d, count(*) FILTER (converted) / count(*) AS conversion_rate,
    coalesce(sum(amount), 0)::DOUBLE AS revenue_90d, coalesce(sum(amount), 0)::DOUBLE / count(*) AS revenue_per_signup
FROM signups GROUP BY ALL
