-- The item fact of a relation named "items", with exact money. The items' own "tag" is carried along.
SELECT i.id AS order_item_key, i.order_id AS order_key, i.user_id AS customer_key, i.product_id AS product_key,
    p.category, p.department, p.distribution_center_id AS distribution_center_key, i.status AS item_status,
    i.created_at::DATE AS order_date, i.created_at AS item_created_at, i.shipped_at, i.delivered_at, i.returned_at,
    i.returned_at NOTNULL AS is_returned, i.sale_price, p.cost AS unit_cost, i.sale_price - p.cost AS gross_margin,
    i.tag
FROM items i JOIN raw_orders o ON o.order_id = i.order_id LEFT JOIN raw_products p ON p.id = i.product_id
