SELECT * EXCLUDE (distribution_center_key),
    (retail_price::DECIMAL(18, 2) - cost::DECIMAL(18, 2))::DOUBLE AS list_margin, distribution_center_key,
    (SELECT name FROM raw_distribution_centers WHERE id = distribution_center_key) AS distribution_center_name
FROM {stg_products}
