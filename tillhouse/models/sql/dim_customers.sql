FROM {stg_customers} LEFT JOIN {int_customer_orders} USING (customer_key)
