-- Each distinct unit at its first arrival, with the newest credible time of sale that earlier deliveries brought.
SELECT *, date_trunc('hour', created_at) AS hour_start, max(credible_at) OVER () AS last_clock,
    max(credible_at) OVER (ORDER BY arrived_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS clock
FROM (
    SELECT *, CASE WHEN created_at <= arrived_at + INTERVAL 1 HOUR THEN created_at END AS credible_at
    FROM (SELECT * EXCLUDE (arrived_at), min(arrived_at) AS arrived_at FROM order_item_arrivals GROUP BY ALL)
)
