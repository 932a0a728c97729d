-- One row per test in "declared", counting its rows in "faults".
SELECT d.*, count(f.test) AS failures, count(f.test) = 0 AS passed
FROM (SELECT model, column_name, unnest(tests) AS test FROM declared) d
LEFT JOIN faults f ON f.model = d.model AND f.column_name = d.column_name AND f.test = d.test
GROUP BY ALL
