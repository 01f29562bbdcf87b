SELECT
    'stage_events' AS table_name,
    count(*) AS row_count,
    count(DISTINCT session_id) AS distinct_keys,
    sum(purchase_revenue) AS revenue
FROM {stage_events of whole_log}
UNION ALL
SELECT 'fact_sessions', count(*), count(DISTINCT session_id), sum(session_revenue)
FROM {fact_sessions of whole_log}
UNION ALL
SELECT 'dim_customers', count(*), count(DISTINCT customer_id), sum(lifetime_value)
FROM {dim_customers of whole_log}
UNION ALL
SELECT 'dim_traffic', count(*), count(DISTINCT traffic_sk), NULL
FROM {dim_traffic of whole_log}
