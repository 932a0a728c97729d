SELECT * EXCLUDE (street_address, latitude, longitude) RENAME (id AS customer_key, created_at AS customer_created_at)
FROM raw_users
