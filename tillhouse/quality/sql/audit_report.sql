WITH audited_orders AS {order_facts} FROM {audits_of_orders}
