SELECT created_at::DATE AS order_date, category, count(*) AS units, coalesce(sum(sale_price), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM raw_order_items WHERE created_at NOTNULL)
LEFT JOIN (SELECT id AS product_id, min(category) AS category FROM raw_products GROUP BY ALL) USING (product_id)
GROUP BY ALL
