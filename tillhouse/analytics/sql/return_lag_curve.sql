WITH spells AS (
    SELECT category, coalesce(returned_at < '2025-01-01', false) AS came_back,
        if(came_back, returned_at::DATE, DATE '2024-12-31') - delivered_at::DATE AS days
    FROM {item_facts} WHERE delivered_at < '2025-01-01' AND (returned_at < delivered_at) IS NOT TRUE
),
steps AS (
    SELECT category, days AS days_since_delivery,
        (SELECT count(*) FROM spells s WHERE s.category IS NOT DISTINCT
            FROM r.category AND s.days >= r.days) AS at_risk,
        count(*) AS returned_units
    FROM spells r WHERE came_back GROUP BY category, days
)
SELECT *, 1 - product(1 - returned_units / at_risk) OVER (PARTITION BY category ORDER BY days_since_delivery)
    AS cumulative_return_rate
FROM steps
