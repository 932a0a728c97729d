WITH layout (source, names) AS (VALUES
    ('raw_users', [
        'first_name', 'last_name', 'email', 'gender', 'city', 'state', 'postal_code', 'country', 'traffic_source',
        'street_address']),
    ('raw_orders', ['status']),
    ('raw_order_items', ['status']),
    ('raw_products', ['name', 'brand', 'category', 'department', 'sku']),
    ('raw_distribution_centers', ['name'])
),
texts (source, cells) AS (
    SELECT 'raw_users',
        [first_name, last_name, email, gender, city, state, postal_code, country, traffic_source, street_address]
    FROM raw_users
    UNION ALL SELECT 'raw_orders', [status] FROM raw_orders
    UNION ALL SELECT 'raw_order_items', [status] FROM raw_order_items
    UNION ALL SELECT 'raw_products', [name, brand, category, department, sku] FROM raw_products
    UNION ALL SELECT 'raw_distribution_centers', [name] FROM raw_distribution_centers
),
counted AS (
    SELECT *, count(v) OVER (PARTITION BY source, column_name, v) AS n FROM (
        SELECT source, unnest(names) AS column_name, unnest(cells) AS v, cells NOTNULL AS is_row
        FROM layout LEFT JOIN texts USING (source))
)
SELECT source, column_name, count(*) FILTER (is_row) AS row_count, count(*) FILTER (is_row AND v IS NULL) AS null_count,
    count(*) FILTER (trim(v, ' ') = '') AS blank_count,
    count(*) FILTER (trim(v, ' ') != '' AND (v LIKE ' %' OR v LIKE '% ')) AS padded_count,
    count(DISTINCT v) AS distinct_count, max(length(v)) AS max_length,
    first(v ORDER BY n DESC, v) AS top_value, nullif(max(n), 0) AS top_count
FROM counted GROUP BY ALL
