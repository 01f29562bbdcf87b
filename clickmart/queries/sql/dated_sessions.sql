-- Sessions with an id and a time, and the UTC day on which they began.
SELECT * FROM {fact_sessions} JOIN (
    SELECT session_id, make_timestamp(epoch_us(min(event_time)))::DATE AS session_day
    FROM raw_events WHERE event_time IS NOT NULL GROUP BY ALL
) USING (session_id)
