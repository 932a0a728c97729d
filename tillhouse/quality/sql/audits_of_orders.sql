-- The four audits of the item fact and of an order fact named "audited_orders".
WITH facts AS {item_facts}
SELECT *, result = 0 AS passed FROM (
    SELECT 'fct_order_items grain == stg_order_items rows' AS check_name,
        count(*) - (SELECT count(*) FROM raw_order_items) AS result FROM facts
    UNION ALL SELECT 'fct_orders grain == stg_orders rows', count(*) - (SELECT count(*) FROM raw_orders)
        FROM audited_orders
    UNION ALL SELECT 'no orphan order_items (item without parent order)', count(*)
        FROM facts ANTI JOIN audited_orders USING (order_key)
    UNION ALL SELECT 'no null sale_price in order items', count(*) - count(sale_price) FROM facts
)
