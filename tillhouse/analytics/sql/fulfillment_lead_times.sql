WITH timed AS (
    SELECT distribution_center_key, date_trunc('month', order_date)::DATE AS month, count(*) AS units,
        list_sort(list(date_diff('microsecond', item_created_at, shipped_at) // 1000000)
            FILTER (shipped_at >= item_created_at)) AS ship,
        list_sort(list(date_diff('microsecond', shipped_at, delivered_at) // 1000000)
            FILTER (delivered_at >= shipped_at)) AS transit
    FROM {item_facts} WHERE order_date NOTNULL GROUP BY ALL
)
SELECT * EXCLUDE (ship, transit), coalesce(len(ship), 0) AS shipped_units, coalesce(len(transit), 0) AS delivered_units,
    ship[(len(ship) + 1) // 2] AS ship_p50_seconds, ship[(9 * len(ship) + 9) // 10] AS ship_p90_seconds,
    transit[(len(transit) + 1) // 2] AS transit_p50_seconds,
        transit[(9 * len(transit) + 9) // 10] AS transit_p90_seconds
FROM timed
