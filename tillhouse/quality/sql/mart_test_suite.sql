WITH declared (model, column_name, tests) AS (VALUES
    ('dim_customers', 'customer_key', ['not_null', 'unique']),
    ('dim_customers', 'gender', ['accepted_values']),
    ('dim_products', 'product_key', ['not_null', 'unique']),
    ('dim_distribution_centers', 'distribution_center_key', ['not_null', 'unique']),
    ('dim_dates', 'date_key', ['not_null', 'unique']),
    ('fct_orders', 'order_key', ['not_null', 'unique']),
    ('fct_orders', 'customer_key', ['not_null', 'relationships']),
    ('fct_order_items', 'order_item_key', ['not_null', 'unique']),
    ('fct_order_items', 'order_key', ['not_null', 'relationships']),
    ('fct_order_items', 'product_key', ['not_null', 'relationships']),
    ('fct_order_items', 'customer_key', ['not_null']),
    ('mart_revenue_by_segment', 'total_revenue', ['not_null']),
    ('mart_product_category_margin', 'total_revenue', ['not_null'])
),
cells (model, column_name, value) AS (
    SELECT 'dim_customers', 'customer_key', id::TEXT FROM raw_users
    UNION ALL SELECT 'dim_products', 'product_key', id::TEXT FROM raw_products
    UNION ALL SELECT 'dim_distribution_centers', 'distribution_center_key', id::TEXT FROM raw_distribution_centers
    UNION ALL SELECT 'dim_dates', 'date_key', date_key::TEXT FROM {dim_dates}
    UNION ALL SELECT 'fct_orders', unnest(['order_key', 'customer_key']), unnest([order_id, user_id])::TEXT
        FROM raw_orders
    UNION ALL SELECT 'fct_order_items', unnest(['order_item_key', 'order_key', 'product_key', 'customer_key']),
        unnest([order_item_key, order_key, product_key, customer_key])::TEXT FROM {item_facts}
    UNION ALL SELECT 'mart_revenue_by_segment', 'total_revenue', total_revenue::TEXT FROM {mart_revenue_by_segment}
    UNION ALL SELECT 'mart_product_category_margin', 'total_revenue', total_revenue::TEXT
        FROM {mart_product_category_margin}
),
faults AS (
    SELECT model, column_name, 'not_null' AS test FROM cells WHERE value IS NULL
    UNION ALL SELECT model, column_name, 'unique' FROM cells GROUP BY model, column_name, value HAVING count(value) > 1
    UNION ALL SELECT model, column_name, 'relationships' FROM {check_relationships}
    UNION ALL SELECT model, column_name, 'accepted_values' FROM {check_accepted_values}
)
FROM {results_of_declared}
