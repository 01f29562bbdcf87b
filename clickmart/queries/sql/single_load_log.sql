-- The history and what staging takes if all deliveries arrive as one load.
WITH latest AS (SELECT max(event_time) AS mark FROM raw_events)
SELECT * FROM raw_events
UNION ALL
SELECT * EXCLUDE (load_no) FROM raw_event_loads
WHERE event_time > (SELECT mark FROM latest) OR (SELECT mark FROM latest) IS NULL
