WITH sessions AS {fact_sessions of whole_log}
SELECT session_id, 'customer_id' AS column_name, customer_id AS missing_value
FROM sessions ANTI JOIN {dim_customers} USING (customer_id)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT session_id, 'traffic_sk', traffic_sk FROM sessions ANTI JOIN {dim_traffic} USING (traffic_sk)
