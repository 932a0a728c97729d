SELECT * EXCLUDE (is_observed) FROM {dim_date_spine} WHERE is_observed
