SELECT
    load_no,
    count(*) AS event_count,
    count(*) - count(session_id) AS null_sessions,
    count(*) - count(user_pseudo_id) AS null_users,
    count(*) - count(event_name) AS null_names,
    count(event_name) - count(stage) AS unknown_names,
    (5 - count(DISTINCT stage))::INTEGER AS missing_stages,
    count(*) FILTER (device_category NOT IN ('desktop', 'mobile', 'tablet', '(not set)'))
        AS unknown_devices,
    CASE
        WHEN null_users + null_names + unknown_names + missing_stages + unknown_devices > 0
            THEN 'FAIL'
        WHEN null_sessions > 0 THEN 'WARN'
        ELSE 'PASS'
    END AS status
FROM raw_event_loads LEFT JOIN {stage_names} ON event_name = stage
GROUP BY load_no
