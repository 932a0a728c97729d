WITH cells AS (
    SELECT 'raw_users' AS source, * FROM (UNPIVOT (
        SELECT struct_pack(kind := typeof(min(COLUMNS(*))), n := count(*), filled := count(COLUMNS(*)))
        FROM (SELECT * EXCLUDE (street_address, latitude, longitude) FROM raw_users)) ON COLUMNS(*))
    UNION ALL SELECT 'raw_orders', * FROM (UNPIVOT (
        SELECT struct_pack(kind := typeof(min(COLUMNS(*))), n := count(*), filled := count(COLUMNS(*)))
        FROM raw_orders) ON COLUMNS(*))
    UNION ALL SELECT 'raw_order_items', * FROM (UNPIVOT (
        SELECT struct_pack(kind := typeof(min(COLUMNS(*))), n := count(*), filled := count(COLUMNS(*)))
        FROM raw_order_items) ON COLUMNS(*))
    UNION ALL SELECT 'raw_products', * FROM (UNPIVOT (
        SELECT struct_pack(kind := typeof(min(COLUMNS(*))), n := count(*), filled := count(COLUMNS(*)))
        FROM raw_products) ON COLUMNS(*))
    UNION ALL SELECT 'raw_distribution_centers', * FROM (UNPIVOT (
        SELECT struct_pack(kind := typeof(min(COLUMNS(*))), n := count(*), filled := count(COLUMNS(*)))
        FROM raw_distribution_centers) ON COLUMNS(*))
)
SELECT source, name AS column_name,
    CASE value.kind WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(value.kind) END
        AS data_type,
    value.n AS row_count, value.n - value.filled AS null_count
FROM cells
