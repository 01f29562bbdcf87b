SELECT * EXCLUDE (load_no) FROM raw_event_loads
EXCEPT
SELECT * FROM raw_events
