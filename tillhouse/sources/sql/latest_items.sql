-- The item source after the whole feed, with the change that each row comes from.
SELECT *, NULL::BIGINT AS change_id FROM raw_order_items WHERE id NOT IN (SELECT id FROM order_item_feed)
UNION ALL BY NAME
SELECT * EXCLUDE (batch_no, changed_at, is_deleted)
FROM (SELECT DISTINCT ON (id) * FROM order_item_feed ORDER BY id, change_id DESC)
WHERE NOT is_deleted
