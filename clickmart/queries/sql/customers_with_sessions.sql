SELECT * FROM {dim_customers} LEFT JOIN {fact_sessions} USING (customer_id)
