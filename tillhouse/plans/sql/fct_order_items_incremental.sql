WITH facts AS {incrementally_loaded_facts} FROM {presented_facts}
