WITH facts AS {item_facts},
with_users AS (FROM facts JOIN raw_users ON id = customer_key),
sliced (request, metrics, period, slice, order_key, customer_key, sale_price, gross_margin, is_returned) AS (
    SELECT 'company_totals', ['order_count', 'total_revenue', 'avg_order_value', 'gross_margin_pct'], NULL::DATE, '{}',
        order_key, customer_key, sale_price, gross_margin, is_returned FROM facts
    UNION ALL SELECT 'monthly_channels', ['total_revenue', 'avg_order_value'], date_trunc('month', order_date)::DATE,
        json_object('traffic_source', traffic_source)::TEXT,
        order_key, customer_key, sale_price, gross_margin, is_returned FROM with_users
    UNION ALL SELECT 'quarterly_categories', ['gross_margin_pct', 'return_rate'],
        date_trunc('quarter', order_date)::DATE,
        json_object('department', department, 'category', category)::TEXT,
        order_key, customer_key, sale_price, gross_margin, is_returned FROM facts
    UNION ALL SELECT 'yearly_paid_countries', ['customer_count', 'total_revenue'], date_trunc('year', order_date)::DATE,
        json_object('country', country)::TEXT, order_key, customer_key, sale_price, gross_margin, is_returned
        FROM with_users WHERE traffic_source IN ('Search', 'Social', 'Display')
    UNION ALL SELECT 'weekly_center_output', ['units_sold'], date_trunc('week', order_date)::DATE,
        json_object('distribution_center_name', name)::TEXT, order_key, customer_key, sale_price, gross_margin,
            is_returned
        FROM facts LEFT JOIN raw_distribution_centers ON id = distribution_center_key
        WHERE item_status IN ('Shipped', 'Complete', 'Returned')
),
totals AS (
    SELECT request, metrics, period, slice, count(DISTINCT order_key) AS order_count, count(*) AS units_sold,
        count(DISTINCT customer_key) AS customer_count, sum(sale_price) AS revenue, sum(gross_margin) AS margin,
        ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 10000 AS return_rate
    FROM sliced GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'company_totals' AS request, '{}' AS slice, 0 AS order_count,
        ['order_count', 'total_revenue', 'avg_order_value', 'gross_margin_pct'] AS metrics
    WHERE NOT EXISTS (FROM facts)
)
SELECT request, period, slice, metric, value
FROM {metrics_of_totals} UNPIVOT INCLUDE NULLS (value FOR metric IN (
    order_count, customer_count, units_sold, total_revenue, avg_order_value, gross_margin_pct, return_rate))
WHERE metric IN metrics
