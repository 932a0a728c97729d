WITH RECURSIVE members AS (SELECT DISTINCT order_key, category FROM {item_facts} WHERE category NOTNULL),
baskets AS (SELECT count(DISTINCT order_key) AS n FROM members),
held (order_key, chosen) AS (
    SELECT DISTINCT order_key, []::TEXT[] FROM members
    UNION ALL
    SELECT order_key, list_append(chosen, category) AS grown FROM held JOIN members USING (order_key), baskets
    WHERE len(chosen) = 0 OR category > chosen[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) * 1000 >= greatest(5000, n)
)
SELECT array_to_string(chosen, '|') AS categories, len(chosen) AS set_size, count(*) AS order_count,
    count(*) / n AS support
FROM held, baskets WHERE len(chosen) > 0 GROUP BY chosen, n
