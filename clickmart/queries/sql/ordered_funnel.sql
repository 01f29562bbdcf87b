WITH RECURSIVE events AS {visit_events}, reached AS (
    SELECT customer_id, session_id, 1 AS stage_no, min(event_time) AS since, NULL::DOUBLE AS waited
    FROM events WHERE stage_no = 1
    GROUP BY customer_id, session_id
    UNION ALL
    SELECT
        customer_id, session_id, events.stage_no, min(event_time),
        (epoch_us(min(event_time)) - epoch_us(min(since))) / 1e6
    FROM reached JOIN events USING (customer_id, session_id)
    WHERE events.stage_no = reached.stage_no + 1 AND event_time >= since
    GROUP BY ALL
)
SELECT
    stage_no,
    stage,
    count(since) AS visits_in_order,
    (SELECT count(DISTINCT (customer_id, session_id)) FROM events WHERE event_name = stage)
        AS visits_any_order,
    avg(waited) AS avg_seconds
FROM {stage_names} LEFT JOIN reached USING (stage_no)
GROUP BY stage_no, stage
