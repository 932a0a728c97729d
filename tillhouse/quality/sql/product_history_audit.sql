-- A history computed from the extracts is sound, so it can only lag behind the catalog.
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS variants
    FROM (SELECT DISTINCT id, name, category, department, cost, retail_price FROM raw_products)
)
SELECT DISTINCT coalesce(id, product_key) AS product_key, CASE
    WHEN variants > 1 THEN 'ambiguous' WHEN product_key IS NULL THEN 'unrecorded' WHEN id IS NULL THEN 'retired'
    WHEN l.category IS DISTINCT FROM v.category OR l.department IS DISTINCT FROM v.department
        OR l.retail_price IS DISTINCT FROM v.retail_price THEN 'outdated' END AS finding
FROM listed l FULL JOIN (FROM {product_versions} WHERE valid_to IS NULL) v ON id = product_key
WHERE finding NOTNULL
