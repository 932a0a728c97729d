WITH totals AS (
    SELECT u.traffic_source, u.country, count(DISTINCT order_key) AS order_count, count(*) AS units_sold,
        sum(sale_price) AS revenue, sum(gross_margin) AS margin
    FROM {item_facts} JOIN raw_users u ON u.id = customer_key GROUP BY ALL
)
SELECT * EXCLUDE (gross_margin_pct) FROM {metrics_of_totals}
