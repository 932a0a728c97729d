SELECT date_trunc('month', order_date)::DATE AS month, department,
    coalesce(sum(sale_price), 0)::DOUBLE AS gross_revenue,
    coalesce(sum(sale_price) FILTER (fate = 'cancelled'), 0)::DOUBLE AS cancelled_revenue,
    coalesce(sum(sale_price) FILTER (fate = 'returned'), 0)::DOUBLE AS returned_revenue,
    coalesce(sum(sale_price) FILTER (fate = 'kept'), 0)::DOUBLE AS net_revenue,
    count(*) FILTER (fate = 'kept') AS net_units,
        coalesce(sum(gross_margin) FILTER (fate = 'kept'), 0)::DOUBLE AS net_margin
FROM (
    SELECT *, CASE WHEN item_status = 'Cancelled' THEN 'cancelled' WHEN is_returned THEN 'returned'
        ELSE 'kept' END AS fate
    FROM {item_facts}
) GROUP BY ALL
