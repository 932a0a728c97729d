WITH needs AS (
    SELECT greatest(date_diff('hour', hour_start, clock), 0) AS wait_hours, count(*) AS units,
        sum(sale_price) AS revenue
    FROM {clocked_arrivals} WHERE credible_at NOTNULL GROUP BY ALL
)
SELECT wait_hours, units, coalesce(sum(units) OVER longer, 0)::BIGINT AS late_units,
    coalesce(sum(revenue) OVER longer, 0)::DOUBLE AS late_revenue, late_units / sum(units) OVER () AS late_share
FROM needs WINDOW longer AS (ORDER BY wait_hours ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
