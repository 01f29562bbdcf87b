WITH paths AS (
    SELECT list(event_name ORDER BY event_time, stage_no) AS steps
    FROM {visit_events}
    WHERE stage_no IS NOT NULL
    GROUP BY customer_id, session_id
)
SELECT
    from_step,
    to_step,
    count(*) AS transitions,
    transitions / sum(transitions) OVER (PARTITION BY from_step) AS share
FROM (
    SELECT unnest(['(entry)'] || steps) AS from_step, unnest(steps || ['(exit)']) AS to_step
    FROM paths
)
GROUP BY from_step, to_step
