SELECT change_id, batch_no, is_deleted, id, order_id, sale_price::DOUBLE AS sale_price, created_at, cursor_at
FROM order_item_feed, (SELECT ifnull(max(created_at), '1900-01-01') AS cursor_at FROM raw_order_items)
WHERE created_at > cursor_at
