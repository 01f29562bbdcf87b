SELECT * FROM raw_event_loads
