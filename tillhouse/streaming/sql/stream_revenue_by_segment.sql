FROM {mart_revenue_by_segment}
