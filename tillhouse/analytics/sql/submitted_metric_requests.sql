WITH listed AS (
    SELECT *, coalesce([entry.dimension FOR entry IN filters], []) AS filtered,
        coalesce(group_by, []) || filtered AS named,
        ['traffic_source', 'country', 'state', 'city', 'gender'] AS of_customer,
        ['department', 'category', 'item_status', 'brand', 'distribution_center_name'] || of_customer AS known
    FROM metric_requests
),
requests AS (
    SELECT *, list_has_any(named, of_customer) AS needs_customer,
        CASE WHEN time_grain NOT IN ('day', 'week', 'month', 'quarter', 'year') THEN 'unknown_grain'
            WHEN list_count(named) < len(named) OR NOT list_has_all(known, named) THEN 'unknown_dimension'
            WHEN first_day > last_day THEN 'reversed_days' END AS refusal
    FROM listed
),
described AS (
    SELECT fact.*, brands.brand, centers.name AS distribution_center_name FROM {item_facts} fact
    LEFT JOIN (SELECT id, min(brand) AS brand FROM raw_products GROUP BY ALL) brands ON brands.id = product_key
    LEFT JOIN raw_distribution_centers centers ON centers.id = distribution_center_key
),
covered AS (
    SELECT *, [department, category, item_status, brand, distribution_center_name,
        traffic_source, country, state, city, gender] AS own_values
    FROM (
        SELECT *, false AS needs_customer FROM described
        UNION ALL BY NAME
        SELECT described.*, traffic_source, country, state, city, gender, true AS needs_customer
        FROM described JOIN raw_users ON id = customer_key
    )
),
totals AS (
    SELECT request_id, 'answered' AS status, date_trunc(time_grain, order_date)::DATE AS period,
        CASE WHEN 'department' IN group_by THEN department END AS department,
        CASE WHEN 'category' IN group_by THEN category END AS category,
        CASE WHEN 'item_status' IN group_by THEN item_status END AS item_status,
        CASE WHEN 'brand' IN group_by THEN brand END AS brand,
        CASE WHEN 'distribution_center_name' IN group_by THEN distribution_center_name END AS distribution_center_name,
        CASE WHEN 'traffic_source' IN group_by THEN traffic_source END AS traffic_source,
        CASE WHEN 'country' IN group_by THEN country END AS country,
        CASE WHEN 'state' IN group_by THEN state END AS state,
        CASE WHEN 'city' IN group_by THEN city END AS city,
        CASE WHEN 'gender' IN group_by THEN gender END AS gender,
        count(DISTINCT order_key) AS order_count, count(*) AS units_sold,
        sum(sale_price) AS revenue, sum(gross_margin) AS margin
    FROM requests JOIN covered USING (needs_customer)
    WHERE refusal IS NULL AND (first_day IS NULL OR order_date >= first_day)
        AND (last_day IS NULL OR order_date <= last_day)
        AND list_has_all(coalesce([entry.dimension FOR entry IN filters
            IF entry.value IS NOT DISTINCT FROM own_values[list_position(known, entry.dimension)]], []), filtered)
    GROUP BY ALL
)
FROM {metrics_of_totals}
UNION ALL BY NAME
SELECT request_id, coalesce(refusal, 'no_sales') AS status FROM requests ANTI JOIN totals USING (request_id)
