SELECT year, quarter, is_weekend, distribution_center_name,
    count(DISTINCT order_key) AS order_count, count(*) AS units_sold, sum(sale_price)::DOUBLE AS total_revenue
FROM {incrementally_loaded_facts}
LEFT JOIN {dim_dates} ON date_key = order_date
LEFT JOIN {dim_distribution_centers} USING (distribution_center_key)
GROUP BY ALL
