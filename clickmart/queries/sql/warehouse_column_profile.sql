WITH counted AS (
    SELECT 'raw_events' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM raw_events
    UNION ALL BY NAME
    SELECT 'stage_events' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM {stage_events}
    UNION ALL BY NAME
    SELECT 'fact_sessions' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM {fact_sessions}
    UNION ALL BY NAME
    SELECT 'dim_customers' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM {dim_customers}
    UNION ALL BY NAME
    SELECT 'dim_traffic' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM {dim_traffic}
), limits (table_name, column_name, limit_pct) AS (
    VALUES
    ('raw_events', 'user_pseudo_id', 0), ('raw_events', 'event_name', 0),
    ('fact_sessions', 'session_id', 0), ('fact_sessions', 'customer_id', 0),
    ('fact_sessions', 'traffic_sk', 5), ('fact_sessions', 'session_revenue', 0),
    ('dim_customers', 'customer_id', 0), ('dim_customers', 'lifetime_value', 1),
    ('dim_traffic', 'traffic_sk', 0), ('dim_traffic', 'traffic_source', 10)
)
SELECT
    table_name,
    column_name,
    counts[1] AS total_rows,
    counts[1] - counts[2] AS null_rows,
    counts[3] AS distinct_values,
    coalesce(round(100000 * null_rows // nullif(total_rows, 0) / 10) / 100, 0) AS null_pct,
    limit_pct::DOUBLE AS limit_pct,
    100 * null_rows > limit_pct * total_rows AS over_limit,
    over_limit AND null_pct <= limit_pct AS hidden_by_rounding
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
LEFT JOIN limits USING (table_name, column_name)
