-- The history and every delivered row.
SELECT * FROM raw_events
UNION ALL
SELECT * EXCLUDE (load_no) FROM raw_event_loads
