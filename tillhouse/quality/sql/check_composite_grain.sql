WITH grains (model, a, b) AS (
    SELECT 'mart_revenue_by_segment', traffic_source, country FROM {mart_revenue_by_segment}
    UNION ALL SELECT 'mart_product_category_margin', department, category FROM {mart_product_category_margin}
    UNION ALL SELECT 'fct_order_items', order_key::TEXT, order_item_key::TEXT FROM {item_facts}
    UNION ALL SELECT 'stg_order_items', order_id::TEXT, inventory_item_id::TEXT FROM raw_order_items
    UNION ALL SELECT 'product_extracts', id::TEXT, extracted_at::TEXT FROM product_extracts
),
held AS (SELECT model, a, b, a NOTNULL AND b NOTNULL AS whole, count(*) AS n FROM grains GROUP BY ALL)
SELECT model, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (whole AND n > 1) AS repeated_keys,
    coalesce(sum(n - 1) FILTER (whole), 0)::BIGINT AS surplus_rows,
    repeated_keys + null_key_rows = 0 AS passed
FROM unnest([
    'mart_revenue_by_segment', 'mart_product_category_margin', 'fct_order_items', 'stg_order_items', 'product_extracts'
]) AS asserted (model)
LEFT JOIN held USING (model) GROUP BY model
