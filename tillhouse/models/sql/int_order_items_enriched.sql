SELECT order_item_key, order_key, customer_key, product_key, product_name, brand, category, department,
    distribution_center_key, distribution_center_name, order_status, item_status, order_date, item_created_at,
    shipped_at, delivered_at, returned_at, sale_price, cost AS unit_cost,
    (sale_price::DECIMAL(18, 2) - cost::DECIMAL(18, 2))::DOUBLE AS gross_margin, returned_at NOTNULL AS is_returned
FROM {stg_order_items}
JOIN (SELECT order_id AS order_key, status AS order_status FROM raw_orders) USING (order_key)
LEFT JOIN {dim_products} USING (product_key)
