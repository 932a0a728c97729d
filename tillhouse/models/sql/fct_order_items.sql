WITH facts AS {item_facts} FROM {presented_facts}
