WITH baskets AS (
    SELECT user_id, order_id, min(sold_at) AS ordered_at, list_sort(list(product_id)) AS basket FROM (
        SELECT user_id, order_id, id, product_id, min(created_at) AS sold_at FROM raw_order_items
        WHERE user_id NOTNULL AND order_id NOTNULL AND product_id NOTNULL AND created_at NOTNULL GROUP BY ALL
    ) GROUP BY ALL
)
SELECT user_id AS customer_key, order_id AS order_key, ordered_at, lag(order_id) OVER w AS previous_order_key,
    lag(ordered_at) OVER w AS previous_ordered_at, len(basket) AS units
FROM baskets WINDOW w AS (PARTITION BY user_id, basket ORDER BY ordered_at, order_id)
QUALIFY ordered_at <= previous_ordered_at + INTERVAL 600 SECOND
