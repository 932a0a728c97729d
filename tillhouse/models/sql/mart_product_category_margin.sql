WITH totals AS (
    SELECT department, category, count(DISTINCT order_key) AS order_count, count(*) AS units_sold,
        count(returned_at) AS units_returned, sum(sale_price) AS revenue, sum(gross_margin) AS margin
    FROM {item_facts} GROUP BY ALL
)
SELECT * EXCLUDE (order_count, avg_order_value, units_returned), units_returned,
    ((20000 * units_returned + units_sold) // (2 * units_sold)) / 10000 AS return_rate
FROM {metrics_of_totals}
