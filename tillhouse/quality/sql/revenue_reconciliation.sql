WITH facts AS {item_facts},
ordered AS (FROM raw_order_items SEMI JOIN raw_orders USING (order_id)),
headed AS (SELECT i.* FROM raw_order_items i JOIN raw_orders USING (order_id)),
known AS (FROM facts SEMI JOIN raw_users ON id = customer_key),
segmented AS (SELECT f.* FROM facts f JOIN raw_users ON id = customer_key),
stages AS (
    SELECT 'staged' AS stage, count(*) AS units, sum(sale_price) AS revenue FROM raw_order_items
    UNION ALL SELECT 'ordered', count(*), sum(sale_price) FROM ordered
    UNION ALL SELECT 'headed', count(*), sum(sale_price) FROM headed
    UNION ALL SELECT 'facts', count(*), sum(sale_price) FROM facts
    UNION ALL SELECT 'known', count(*), sum(sale_price) FROM known
    UNION ALL SELECT 'segmented', count(*), sum(sale_price) FROM segmented
)
SELECT line, a.units - coalesce(b.units, 0) AS units,
    (coalesce(a.revenue, 0) - coalesce(b.revenue, 0))::DOUBLE AS revenue
FROM (VALUES
    ('staged', 'staged', NULL), ('orphan_items', 'ordered', 'staged'), ('repeated_orders', 'headed', 'ordered'),
    ('repeated_products', 'facts', 'headed'), ('item_fact', 'facts', NULL), ('unknown_customers', 'known', 'facts'),
    ('repeated_customers', 'segmented', 'known'), ('segment_mart', 'segmented', NULL), ('category_mart', 'facts', NULL)
) AS lines (line, reached, left_behind)
JOIN stages a ON a.stage = reached LEFT JOIN stages b ON b.stage = left_behind
