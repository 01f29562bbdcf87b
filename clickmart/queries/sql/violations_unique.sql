SELECT model, column_name, cell AS key_value, occurrences
FROM {model_values}
WHERE cell IS NOT NULL AND occurrences > 1 AND model || '.' || column_name IN (
    'stage_events.session_id', 'fact_sessions.session_id', 'dim_customers.customer_id',
    'dim_traffic.traffic_sk'
)
