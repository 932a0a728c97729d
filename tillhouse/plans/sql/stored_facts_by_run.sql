-- The incrementally loaded item fact after each run. A run's cursor is the greatest creation time
-- in the first load or among the unambiguous rows of the runs before it.
WITH facts AS {facts_by_run},
unambiguous AS (
    FROM (SELECT DISTINCT * FROM facts WHERE run_no > 0) QUALIFY count(*) OVER (PARTITION BY run_no, order_item_key) = 1
),
newest AS (
    SELECT 0 AS run_no, coalesce(max(item_created_at), TIMESTAMP '1900-01-01') AS created_at FROM facts WHERE run_no = 0
    UNION ALL SELECT run_no, max(item_created_at) FROM unambiguous GROUP BY ALL
),
loaded AS (
    FROM facts WHERE run_no = 0
    UNION ALL
    FROM unambiguous u WHERE item_created_at > (SELECT max(created_at) FROM newest n WHERE n.run_no < u.run_no)
)
SELECT r.run_no, l.* EXCLUDE (run_no)
FROM {feed_runs} r JOIN loaded l ON l.run_no <= r.run_no
QUALIFY l.run_no = max(l.run_no) OVER (PARTITION BY r.run_no, order_item_key)
