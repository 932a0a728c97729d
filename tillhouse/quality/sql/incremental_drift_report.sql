WITH stored AS (
    SELECT order_item_key, list_sort(list(f)) AS held, sum(sale_price) AS revenue
    FROM {incrementally_loaded_facts} f GROUP BY ALL
),
fresh AS (SELECT order_item_key, list_sort(list(f)) AS held, sum(sale_price) AS revenue
    FROM {refreshed_facts} f GROUP BY ALL)
SELECT order_item_key, CASE WHEN s.held IS NULL THEN 'missing' WHEN f.held IS NULL THEN 'removed'
    ELSE 'stale' END AS drift,
    coalesce(len(s.held), 0) AS stored_rows, coalesce(len(f.held), 0) AS fresh_rows,
    (coalesce(f.revenue, 0) - coalesce(s.revenue, 0))::DOUBLE AS revenue_gap
FROM stored s FULL JOIN fresh f USING (order_item_key)
WHERE s.held IS DISTINCT FROM f.held
