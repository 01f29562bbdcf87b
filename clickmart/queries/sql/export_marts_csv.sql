WITH marts AS (
    SELECT
        'fact_sessions' AS table_name,
        [session_id::VARCHAR, customer_id, traffic_sk, device_category] AS before_flags,
        [is_session_start, is_view_item, is_add_to_cart, is_begin_checkout, is_purchase] AS flags,
        [session_revenue::VARCHAR] AS after_flags
    FROM {fact_sessions}
    UNION ALL
    SELECT
        'dim_customers',
        [customer_id, main_country, lifetime_value::VARCHAR, total_orders::VARCHAR], [], []
    FROM {dim_customers}
    UNION ALL
    SELECT 'dim_traffic', [traffic_sk, traffic_source, traffic_medium], [], [] FROM {dim_traffic}
)
SELECT table_name, array_to_string(
    [coalesce('"' || replace(field, '"', '""') || '"', 'NULL') FOR field IN before_flags]
    || flags::VARCHAR[]
    || ['"' || field || '"' FOR field IN after_flags],
    ','
) AS record
FROM marts
