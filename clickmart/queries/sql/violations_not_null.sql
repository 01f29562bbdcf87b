SELECT 'session_id' AS column_name, * FROM {stage_events} WHERE session_id IS NULL
UNION ALL SELECT 'user_pseudo_id', * FROM {stage_events} WHERE user_pseudo_id IS NULL
UNION ALL SELECT 'event_name', * FROM {stage_events} WHERE event_name IS NULL
