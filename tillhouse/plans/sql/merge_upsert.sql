WITH batch AS (
    SELECT DISTINCT ON (id) * EXCLUDE (change_id, batch_no, changed_at, is_deleted)
    FROM order_item_feed WHERE NOT is_deleted ORDER BY id, change_id DESC
)
SELECT * REPLACE (sale_price::DOUBLE AS sale_price) FROM (
    SELECT *, 'kept' AS merge_action FROM raw_order_items WHERE id NOT IN (SELECT id FROM batch)
    UNION ALL BY NAME
    SELECT *, if(id IN (SELECT id FROM raw_order_items), 'updated', 'inserted') AS merge_action FROM batch
)
