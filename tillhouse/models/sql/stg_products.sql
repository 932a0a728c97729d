SELECT * REPLACE (cost::DOUBLE AS cost, retail_price::DOUBLE AS retail_price)
    RENAME (id AS product_key, name AS product_name, distribution_center_id AS distribution_center_key)
FROM raw_products
