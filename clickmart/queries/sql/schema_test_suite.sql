WITH declared (model, test_name, column_names) AS (
    VALUES
    ('stage_events', 'not_null', ['session_id', 'user_pseudo_id', 'event_name']),
    ('stage_events', 'accepted_values', ['event_name', 'device_category']),
    ('fact_sessions', 'unique', ['session_id']),
    ('fact_sessions', 'not_null', ['session_id', 'customer_id', 'traffic_sk', 'session_revenue']),
    ('fact_sessions', 'accepted_values', ['device_category', 'is_session_start', 'is_view_item',
        'is_add_to_cart', 'is_begin_checkout', 'is_purchase']),
    ('fact_sessions', 'relationships', ['customer_id', 'traffic_sk']),
    ('dim_customers', 'unique', ['customer_id']),
    ('dim_customers', 'not_null', ['customer_id', 'lifetime_value', 'total_orders']),
    ('dim_traffic', 'unique', ['traffic_sk']),
    ('dim_traffic', 'not_null', ['traffic_sk', 'traffic_source', 'traffic_medium'])
), counted AS {model_values}, offences AS (
    SELECT model, column_name, 'not_null' AS test_name, occurrences AS weight
    FROM counted WHERE cell IS NULL
    UNION ALL SELECT model, column_name, 'unique', 1 FROM {violations_unique}
    UNION ALL SELECT model, column_name, 'accepted_values', 1 FROM {violations_accepted_values}
    UNION ALL
    SELECT model, column_name, 'relationships', occurrences
    FROM counted
    ANTI JOIN (SELECT column_name, cell FROM counted WHERE model LIKE 'dim%')
        USING (column_name, cell)
    WHERE cell IS NOT NULL
)
SELECT
    model, column_name, test_name,
    coalesce(sum(weight), 0)::BIGINT AS failures,
    CASE
        WHEN failures = 0 THEN 'PASS'
        WHEN model = 'stage_events' AND column_name = 'session_id' THEN 'WARN'
        ELSE 'ERROR'
    END AS status
FROM (SELECT model, test_name, unnest(column_names) AS column_name FROM declared)
LEFT JOIN offences USING (model, column_name, test_name)
GROUP BY model, column_name, test_name
