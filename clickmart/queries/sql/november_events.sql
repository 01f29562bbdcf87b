SELECT * FROM raw_events WHERE event_date BETWEEN 20201101 AND 20201130
