WITH facts AS (FROM {item_facts} WHERE order_date NOTNULL AND item_status IS DISTINCT FROM 'Cancelled'),
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM facts)
SELECT distribution_center_key, calendar_date, count(*) FILTER (is_open) AS open_units,
    count(*) FILTER (is_open AND calendar_date - order_date > 3) AS overdue_units,
    coalesce(sum(sale_price) FILTER (is_open), 0)::DOUBLE AS open_value
FROM (
    SELECT *, order_date <= calendar_date AND (shipped_at IS NULL OR calendar_date < shipped_at::DATE) AS is_open
    FROM facts, days
) GROUP BY ALL
