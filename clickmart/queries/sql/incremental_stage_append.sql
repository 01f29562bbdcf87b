SELECT * FROM {stage_events of admitted_log}
