WITH declared (model, column_name, tests) AS (VALUES
    ('stg_customers', 'customer_key', ['not_null', 'unique']),
    ('stg_orders', 'order_key', ['not_null', 'unique']),
    ('stg_orders', 'customer_key', ['not_null', 'relationships']),
    ('stg_orders', 'order_status', ['accepted_values']),
    ('stg_order_items', 'order_item_key', ['not_null', 'unique']),
    ('stg_order_items', 'order_key', ['not_null', 'relationships']),
    ('stg_order_items', 'product_key', ['not_null']),
    ('stg_order_items', 'customer_key', ['not_null']),
    ('stg_products', 'product_key', ['not_null', 'unique']),
    ('stg_distribution_centers', 'distribution_center_key', ['not_null', 'unique'])
),
-- The sources' own ids are never null, and those of the centers never repeat.
faults AS (
    SELECT model, column_name, 'not_null' AS test FROM {check_not_null}
    UNION ALL SELECT model, column_name, 'relationships' FROM {check_relationships}
    UNION ALL SELECT model, column_name, 'accepted_values' FROM {check_accepted_values}
    UNION ALL SELECT model, column_name, 'unique'
        FROM {check_unique} JOIN declared USING (model) WHERE 'unique' IN tests
)
FROM {results_of_declared}
