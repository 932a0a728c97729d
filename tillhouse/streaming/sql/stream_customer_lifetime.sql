FROM {int_customer_orders}
