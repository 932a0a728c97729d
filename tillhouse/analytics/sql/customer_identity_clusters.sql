WITH RECURSIVE tidy AS (
    SELECT id, nullif(lower(trim(COLUMNS('email|first_name|last_name|street_address|postal_code'), ' ')), '')
    FROM raw_users
),
links AS (
    SELECT a.id AS a, b.id AS b FROM tidy a JOIN tidy b USING (email) WHERE email != 'none@mail.example'
    UNION SELECT a.id, b.id FROM tidy a JOIN tidy b USING (first_name, last_name, street_address, postal_code)
),
reached (id, other) AS (
    SELECT id, id FROM raw_users UNION SELECT id, b FROM reached JOIN links ON a = other
)
SELECT id AS customer_key, min(other) AS person_key, count(*) AS account_count FROM reached GROUP BY ALL
