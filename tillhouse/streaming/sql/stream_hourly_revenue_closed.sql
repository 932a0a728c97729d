-- With the whole table in one micro-batch, only the units without a time or from the future are diverted.
WITH clock AS (SELECT max(created_at) FROM raw_order_items WHERE created_at <= current_localtimestamp())
SELECT hour_start, count(*) AS units, coalesce(sum(sale_price), 0)::DOUBLE AS revenue,
    CASE WHEN hour_start IS NULL THEN 'late'
        WHEN hour_start > current_localtimestamp() THEN 'future'
        WHEN hour_start + INTERVAL 7 HOUR <= (FROM clock) THEN 'published'
        ELSE 'open' END AS status
FROM (SELECT date_trunc('hour', created_at) AS hour_start, sale_price FROM raw_order_items) GROUP BY hour_start
