-- The item source as each run sees it.
WITH runs AS {feed_runs},
winners AS (
    SELECT DISTINCT ON (r.run_no, f.id) r.run_no, f.*
    FROM runs r JOIN order_item_feed f ON f.batch_no <= r.batch_no
    ORDER BY r.run_no, f.id, f.change_id DESC
)
SELECT r.run_no, i.* FROM runs r, raw_order_items i
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.run_no = r.run_no AND w.id = i.id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, batch_no, changed_at, is_deleted) FROM winners WHERE NOT is_deleted
