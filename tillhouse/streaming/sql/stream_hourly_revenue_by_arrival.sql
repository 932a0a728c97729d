SELECT hour_start, count(*) AS units, coalesce(sum(sale_price), 0)::DOUBLE AS revenue,
    CASE WHEN created_at IS NULL THEN 'late'
        WHEN credible_at IS NULL THEN 'future'
        WHEN hour_start + INTERVAL 7 HOUR <= clock THEN 'late'
        WHEN hour_start + INTERVAL 7 HOUR <= last_clock THEN 'published'
        ELSE 'open' END AS status
FROM {clocked_arrivals} GROUP BY ALL
