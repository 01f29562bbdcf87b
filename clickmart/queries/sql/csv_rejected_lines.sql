SELECT * EXCLUDE (f) FROM {judged_records} WHERE reason IS NOT NULL
