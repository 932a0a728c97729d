SELECT column_name, key_value, count(*) AS approx_rows, (SELECT count(*) FROM raw_order_items) AS total_rows
FROM (UNPIVOT raw_order_items ON user_id, product_id, order_id INTO NAME column_name VALUE key_value)
GROUP BY column_name, key_value HAVING 100 * count(*) >= (SELECT count(*) FROM raw_order_items)
