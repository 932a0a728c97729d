SELECT batch_no, department, category, count(*) AS units_sold, count(returned_at) AS units_returned,
    sum(sale_price)::DOUBLE AS total_revenue, sum(gross_margin)::DOUBLE AS total_gross_margin
FROM {facts_by_run} JOIN {feed_runs} USING (run_no)
WHERE run_no > 0 GROUP BY ALL
