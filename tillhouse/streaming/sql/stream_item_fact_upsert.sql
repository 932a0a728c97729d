WITH facts AS {latest_facts} FROM {presented_facts}
