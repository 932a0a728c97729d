SELECT department, category,
    row_number() OVER (PARTITION BY department, category ORDER BY coalesce(sum(sale_price), 0) DESC, product_key)
        AS revenue_rank,
    product_key, count(*) AS units, count(returned_at) AS units_returned,
    coalesce(sum(sale_price), 0)::DOUBLE AS revenue, coalesce(sum(gross_margin), 0)::DOUBLE AS margin
FROM {item_facts} WHERE product_key NOTNULL
GROUP BY department, category, product_key QUALIFY revenue_rank <= 10
