SELECT id AS order_item_key, order_id AS order_key, created_at AS item_created_at,
    created_at + INTERVAL 72 HOUR AS deadline_at, shipped_at, if(shipped_at IS NULL, 'overdue', 'shipped_late') AS alert
FROM (SELECT DISTINCT ON (id) * FROM order_item_feed ORDER BY id, change_id DESC)
WHERE NOT is_deleted AND status IS DISTINCT FROM 'Cancelled'
    AND coalesce(shipped_at, (SELECT max(changed_at) FROM order_item_feed)) > deadline_at
