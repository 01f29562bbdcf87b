SELECT sessions.*, last_load_no
FROM {fact_sessions of admitted_log} AS sessions
JOIN (SELECT session_id AS id, max(load_no) AS last_load_no FROM {admitted_log} GROUP BY ALL)
    ON session_id IS NOT DISTINCT FROM id
