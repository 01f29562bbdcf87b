WITH runs AS (
    SELECT (row_number() OVER (ORDER BY load_no NULLS FIRST) - 1)::INTEGER AS run_no, load_no
    FROM (SELECT NULL::INTEGER AS load_no UNION SELECT load_no FROM raw_event_loads)
), events AS (
    SELECT
        staged.* EXCLUDE (load_no),
        run_no AS staged_in,
        min(run_no) OVER (PARTITION BY session_id) AS session_from,
        [session_id] AS session,
        [user_pseudo_id] AS customer,
        [traffic_source, traffic_medium] AS channel
    FROM {incremental_stage_append} AS staged
    JOIN runs ON staged.load_no IS NOT DISTINCT FROM runs.load_no
)
SELECT
    run_no,
    load_no,
    count(*) FILTER (staged_in = run_no) AS admitted_events,
    count(DISTINCT session) FILTER (session_from = run_no) AS sessions_inserted,
    count(DISTINCT session) FILTER (staged_in = run_no AND session_from < run_no)
        AS sessions_updated,
    max(event_time) AS high_water,
    count(staged_in) AS staged_rows,
    count(DISTINCT session) AS session_rows,
    count(DISTINCT customer) AS customer_rows,
    count(DISTINCT channel) AS traffic_rows,
    coalesce(sum(purchase_revenue), 0) AS revenue
FROM runs LEFT JOIN events ON staged_in <= run_no
GROUP BY run_no, load_no
