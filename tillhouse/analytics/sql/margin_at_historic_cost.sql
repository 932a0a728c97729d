WITH costed AS (
    SELECT *, (
        SELECT first(cost ORDER BY extracted_at DESC, cost DESC) FROM product_extracts
        WHERE id = product_key AND extracted_at <= item_created_at AND cost NOTNULL) AS old_cost
    FROM {item_facts} WHERE order_date NOTNULL
)
SELECT date_trunc('month', order_date)::DATE AS month, category, count(*) AS units,
    count(*) FILTER (compared) AS compared_units,
    coalesce(sum(sale_price - unit_cost) FILTER (compared), 0)::DOUBLE AS current_margin,
    coalesce(sum(sale_price - old_cost) FILTER (compared), 0)::DOUBLE AS historic_margin,
    coalesce(sum(unit_cost - old_cost) FILTER (compared), 0)::DOUBLE AS restatement
FROM (SELECT *, (sale_price + unit_cost + old_cost) NOTNULL AS compared FROM costed) GROUP BY ALL
