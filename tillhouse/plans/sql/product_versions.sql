WITH accepted AS (
    FROM (SELECT DISTINCT id, extracted_at, name, category, department, cost, retail_price FROM product_extracts)
    QUALIFY count(*) OVER (PARTITION BY id, extracted_at) = 1
),
opening AS (
    FROM accepted WINDOW w AS (PARTITION BY id ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1 OR retail_price IS DISTINCT FROM lag(retail_price) OVER w
        OR category IS DISTINCT FROM lag(category) OVER w OR department IS DISTINCT FROM lag(department) OVER w
)
SELECT id AS product_key, name AS product_name, category, department, cost, retail_price, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS valid_to
FROM opening
