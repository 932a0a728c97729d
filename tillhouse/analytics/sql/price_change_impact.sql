WITH versions AS {product_versions}
SELECT v.product_key, v.valid_from AS changed_at, p.retail_price::DOUBLE AS old_price,
    v.retail_price::DOUBLE AS new_price,
    count(*) FILTER (created_at < v.valid_from) AS units_before,
        count(*) FILTER (created_at >= v.valid_from) AS units_after,
    coalesce(sum(sale_price) FILTER (created_at < v.valid_from), 0)::DOUBLE AS revenue_before,
    coalesce(sum(sale_price) FILTER (created_at >= v.valid_from), 0)::DOUBLE AS revenue_after
FROM versions v
JOIN versions p ON p.product_key = v.product_key AND p.valid_to = v.valid_from AND p.retail_price != v.retail_price
LEFT JOIN raw_order_items ON product_id = v.product_key
    AND created_at >= v.valid_from - INTERVAL 28 DAY AND created_at < v.valid_from + INTERVAL 28 DAY
GROUP BY ALL
