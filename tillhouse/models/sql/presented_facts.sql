-- A relation named "facts" with its money as floating-point numbers.
SELECT * REPLACE (sale_price::DOUBLE AS sale_price, unit_cost::DOUBLE AS unit_cost,
    gross_margin::DOUBLE AS gross_margin)
FROM facts
