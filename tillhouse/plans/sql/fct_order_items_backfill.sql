WITH added AS (FROM {refreshed_facts} WHERE order_date BETWEEN '2024-12-01' AND '2025-01-31'),
facts AS (
    FROM {item_facts}
    WHERE (order_date BETWEEN '2024-12-01' AND '2025-01-31') IS NOT TRUE
        AND order_item_key NOT IN (SELECT order_item_key FROM added)
    UNION ALL BY NAME FROM added
)
FROM {presented_facts}
