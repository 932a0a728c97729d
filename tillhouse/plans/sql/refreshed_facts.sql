SELECT * EXCLUDE (change_id) FROM {latest_facts}
