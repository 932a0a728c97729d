WITH facts AS {item_facts},
results (kind, check_name, result) AS (
    SELECT 'audit', check_name, result FROM {audit_report}
    UNION ALL SELECT 'audit', 'segment mart units', coalesce(sum(units_sold), 0) - (SELECT count(*) FROM facts)
        FROM {mart_revenue_by_segment}
    UNION ALL SELECT 'audit', 'category mart units', coalesce(sum(units_sold), 0) - (SELECT count(*) FROM facts)
        FROM {mart_product_category_margin}
    UNION ALL SELECT 'audit', 'order fact units', coalesce(sum(item_count), 0) - (SELECT count(*) FROM facts)
        FROM {fct_orders}
    UNION ALL SELECT 'audit', 'customer units',
        coalesce(sum(lifetime_units), 0) - (SELECT count(*) FROM raw_order_items) FROM {dim_customers}
    UNION ALL SELECT 'relationships', 'raw_order_items.user_id', count(user_id)
        FROM raw_order_items ANTI JOIN raw_users ON raw_users.id = user_id
    UNION ALL SELECT 'relationships', 'raw_order_items.product_id', count(product_id)
        FROM raw_order_items ANTI JOIN raw_products ON raw_products.id = product_id
    UNION ALL SELECT 'relationships', 'raw_products.distribution_center_id', count(distribution_center_id)
        FROM raw_products ANTI JOIN raw_distribution_centers AS centers ON centers.id = distribution_center_id
    UNION ALL SELECT 'relationships', 'fct_order_items.order_date', count(order_date)
        FROM facts ANTI JOIN {dim_dates} ON date_key = order_date
)
SELECT kind, check_name, result::BIGINT AS result, result = 0 AS passed FROM results
