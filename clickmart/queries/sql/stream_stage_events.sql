SELECT * FROM {stage_events of delivered_events}
