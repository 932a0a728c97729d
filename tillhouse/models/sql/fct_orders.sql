SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue, total_gross_margin::DOUBLE AS total_gross_margin)
FROM {order_facts}
