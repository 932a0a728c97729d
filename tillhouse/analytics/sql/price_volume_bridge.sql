WITH products AS (
    SELECT category, product_key,
        count(*) FILTER (year(order_date) = 2023) AS n0, count(*) FILTER (year(order_date) = 2024) AS n1,
        (100 * sum(sale_price) FILTER (year(order_date) = 2023))::HUGEINT AS cents0,
        (100 * sum(sale_price) FILTER (year(order_date) = 2024))::HUGEINT AS cents1
    FROM {item_facts} WHERE sale_price NOTNULL AND year(order_date) IN (2023, 2024) GROUP BY ALL
)
SELECT category, coalesce(sum(cents0), 0) / 100 AS base_revenue, coalesce(sum(cents1), 0) / 100 AS current_revenue,
    coalesce(sum(volume) FILTER (n1 > 0), 0) / 100 AS volume_effect,
    coalesce(sum(cents1 - cents0 - volume), 0) / 100 AS price_effect,
    coalesce(sum(cents1) FILTER (n0 = 0), 0) / 100 AS new_revenue,
    coalesce(sum(cents0) FILTER (n1 = 0), 0) / 100 AS lost_revenue
FROM (SELECT *, (n1 - n0) * cents0 AS moved, sign(moved) * ((2 * abs(moved) + n0) // nullif(2 * n0, 0)) AS volume
    FROM products)
GROUP BY ALL
