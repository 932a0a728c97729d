WITH totals AS (
    SELECT grouping(month, traffic_source, country, department) AS rolled_up, month, traffic_source, country,
        department,
        count(DISTINCT order_key) AS order_count, count(*) AS units_sold,
        sum(sale_price) AS revenue, sum(gross_margin) AS margin
    FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM {item_facts})
    JOIN raw_users ON id = customer_key
    GROUP BY CUBE (month, traffic_source, country, department) HAVING count(*) > 0
)
FROM {metrics_of_totals}
