-- The ratios of a relation named "totals", rounded half away from zero in whole-number arithmetic.
SELECT * EXCLUDE (revenue, margin, r, m),
    revenue::DOUBLE AS total_revenue, margin::DOUBLE AS total_gross_margin,
    sign(r) * ((2 * abs(r) + order_count) // (2 * order_count)) / 100 AS avg_order_value,
    sign(m * r) * ((20000 * abs(m) + abs(r)) // nullif(2 * abs(r), 0)) / 10000 AS gross_margin_pct
FROM (SELECT *, (revenue * 100)::HUGEINT AS r, (margin * 100)::HUGEINT AS m FROM totals)
