SELECT batch_no, verdict, count(DISTINCT change_id) AS changes, count(*) AS deliveries FROM (
    SELECT *, CASE
        WHEN is_deleted THEN 'deletion'
        WHEN order_id IS NULL OR user_id IS NULL OR product_id IS NULL THEN 'null_key'
        WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'unknown_order'
        WHEN product_id NOT IN (SELECT id FROM raw_products) THEN 'unknown_product'
        WHEN sale_price IS NULL THEN 'null_price' ELSE 'ok' END AS verdict
    FROM order_item_feed
) GROUP BY ALL
