SELECT * EXCLUDE (valid_from, valid_to) REPLACE (cost::DOUBLE AS cost, retail_price::DOUBLE AS retail_price),
    md5(product_key || '|' || valid_from) AS scd_id, valid_from AS updated_at, valid_from, valid_to
FROM {product_versions}
