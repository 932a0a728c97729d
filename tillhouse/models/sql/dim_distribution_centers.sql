SELECT * RENAME (id AS distribution_center_key, name AS distribution_center_name) FROM raw_distribution_centers
