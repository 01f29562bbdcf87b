SELECT sessions.*, lifetime_value, total_orders
FROM {fact_sessions of single_load_log} AS sessions
LEFT JOIN {dim_customers of single_load_log} USING (customer_id)
