WITH facts AS {refreshed_facts} FROM {presented_facts}
