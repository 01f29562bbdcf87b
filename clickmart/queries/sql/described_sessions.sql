-- Sessions with their channels, and their customer's country and band.
SELECT sessions.*, main_country, ltv_segment
FROM {sessions_with_traffic} AS sessions
JOIN {dim_customers} USING (customer_id)
JOIN {ltv_segments} USING (customer_id)
