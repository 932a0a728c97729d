SELECT * EXCLUDE (run_no) FROM {stored_facts_by_run} WHERE run_no = (SELECT max(run_no) FROM {feed_runs})
