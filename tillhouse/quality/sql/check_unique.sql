FROM (
    SELECT 'stg_customers' AS model, customer_key AS key_value, count(*) AS row_count, count(DISTINCT t) AS variants
    FROM {stg_customers} t GROUP BY ALL
    UNION ALL SELECT 'stg_orders', order_id, count(*), count(DISTINCT t) FROM raw_orders t GROUP BY ALL
    UNION ALL SELECT 'stg_order_items', id, count(*), count(DISTINCT t) FROM raw_order_items t GROUP BY ALL
    UNION ALL SELECT 'stg_products', id, count(*), count(DISTINCT t) FROM raw_products t GROUP BY ALL
) WHERE row_count > 1
