WITH items AS (SELECT *, NULL AS tag FROM raw_order_items) SELECT * EXCLUDE (tag) FROM {facts_of_items}
