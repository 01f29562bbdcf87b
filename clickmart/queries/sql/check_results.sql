-- The quality report without its wording and its time stamp.
WITH sessions AS {fact_sessions}, customers AS {dim_customers}, traffic AS {dim_traffic},
nulls (check_no, table_name, highest, filled, total) AS (
    SELECT 5, 'fact_sessions', 0, count(session_id), count(*) FROM sessions
    UNION ALL SELECT 6, 'fact_sessions', 0, count(customer_id), count(*) FROM sessions
    UNION ALL SELECT 7, 'fact_sessions', 5, count(traffic_sk), count(*) FROM sessions
    UNION ALL SELECT 8, 'fact_sessions', 0, count(session_revenue), count(*) FROM sessions
    UNION ALL SELECT 9, 'dim_customers', 0, count(customer_id), count(*) FROM customers
    UNION ALL SELECT 10, 'dim_customers', 1, count(lifetime_value), count(*) FROM customers
    UNION ALL SELECT 11, 'dim_traffic', 0, count(traffic_sk), count(*) FROM traffic
    UNION ALL SELECT 12, 'dim_traffic', 10, count(traffic_source), count(*) FROM traffic
    UNION ALL SELECT 13, 'raw_events', 0, count(user_pseudo_id), count(*) FROM raw_events
    UNION ALL SELECT 14, 'raw_events', 0, count(event_name), count(*) FROM raw_events
), counts (check_no, check_name, table_name, severity, value) AS (
    SELECT 1, 'row_count', 'raw_events', 'FAIL', count(*) FROM raw_events
    UNION ALL SELECT 2, 'row_count', 'fact_sessions', 'FAIL', count(*) FROM sessions
    UNION ALL SELECT 3, 'row_count', 'dim_customers', 'FAIL', count(*) FROM customers
    UNION ALL SELECT 4, 'row_count', 'dim_traffic', 'FAIL', count(*) FROM traffic
    UNION ALL SELECT 15, 'pk_uniqueness', 'fact_sessions', 'FAIL',
        count(*) - count(DISTINCT session_id) FROM sessions
    UNION ALL SELECT 16, 'pk_uniqueness', 'dim_customers', 'FAIL',
        count(*) - count(DISTINCT customer_id) FROM customers
    UNION ALL SELECT 17, 'pk_uniqueness', 'dim_traffic', 'FAIL',
        count(*) - count(DISTINCT traffic_sk) FROM traffic
    UNION ALL SELECT 18, 'referential_integrity', 'fact_sessions', 'WARN', count(*)
        FROM sessions ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 19, 'referential_integrity', 'fact_sessions', 'WARN', count(*)
        FROM sessions ANTI JOIN traffic USING (traffic_sk)
    UNION ALL SELECT 20, 'funnel_logic', 'fact_sessions', 'WARN', count(*)
        FROM sessions WHERE is_purchase > is_begin_checkout
    UNION ALL SELECT 21, 'funnel_logic', 'fact_sessions', 'FAIL',
        coalesce(sum(is_begin_checkout - is_purchase), 0) FROM sessions
    UNION ALL SELECT 22, 'revenue_sanity', 'fact_sessions', 'FAIL', count(*)
        FROM sessions WHERE session_revenue < 0
    UNION ALL SELECT 23, 'revenue_sanity', 'fact_sessions', 'WARN', count(*)
        FROM sessions WHERE session_revenue > 0 AND is_purchase = 0
)
SELECT
    check_no, check_name, table_name,
    if(CASE WHEN check_no <= 4 THEN value > 0 WHEN check_no = 21 THEN value >= 0 ELSE value = 0 END,
        'PASS', severity) AS status,
    value::DOUBLE AS value
FROM counts
UNION ALL
SELECT check_no, 'null_rate', table_name, if(rate <= highest, 'PASS', 'FAIL'), rate
FROM (
    SELECT *, coalesce(round(100000 * (total - filled) // nullif(total, 0) / 10) / 100, 0) AS rate
    FROM nulls
)
UNION ALL
SELECT 24, 'event_coverage', 'raw_events', if(count(stage) = 5, 'PASS', 'FAIL'), count(*)
FROM (SELECT DISTINCT event_name FROM raw_events) LEFT JOIN {stage_names} ON event_name = stage
