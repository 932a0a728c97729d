WITH listings AS (SELECT DISTINCT id, extracted_at, category, department, cost, retail_price FROM product_extracts),
states AS (
    SELECT k.id, r.extracted_at, l.id NOTNULL AS listed, category, department, cost, retail_price
    FROM (SELECT DISTINCT id FROM listings) k CROSS JOIN (SELECT DISTINCT extracted_at FROM listings) r
    LEFT JOIN listings l ON l.id = k.id AND l.extracted_at = r.extracted_at
    QUALIFY count(*) OVER (PARTITION BY k.id, r.extracted_at) = 1
),
turns AS (
    FROM states WINDOW w AS (PARTITION BY id ORDER BY extracted_at)
    QUALIFY listed IS DISTINCT FROM lag(listed) OVER w
        OR category IS DISTINCT FROM lag(category) OVER w OR department IS DISTINCT FROM lag(department) OVER w
        OR cost IS DISTINCT FROM lag(cost) OVER w OR retail_price IS DISTINCT FROM lag(retail_price) OVER w
)
SELECT id AS product_key, category, department, cost::DOUBLE AS cost, retail_price::DOUBLE AS retail_price,
    extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to,
    CASE lead(listed) OVER w WHEN true THEN 'changed' WHEN false THEN 'deleted' END AS end_reason
FROM turns WINDOW w AS (PARTITION BY id ORDER BY extracted_at) QUALIFY listed
