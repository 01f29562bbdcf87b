SELECT * FROM {flatten_events} WHERE event_name IN (SELECT stage FROM {stage_names})
