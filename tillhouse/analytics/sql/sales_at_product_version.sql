SELECT i.id AS order_item_key, i.product_id AS product_key, i.created_at AS item_created_at,
    i.sale_price::DOUBLE AS sale_price, v.valid_from, v.category, v.department, v.retail_price::DOUBLE AS retail_price,
    (v.retail_price - i.sale_price)::DOUBLE AS discount
FROM raw_order_items i
LEFT JOIN {product_versions} v
    ON v.product_key = i.product_id AND v.valid_from <= i.created_at AND i.created_at < coalesce(v.valid_to, 'infinity')
