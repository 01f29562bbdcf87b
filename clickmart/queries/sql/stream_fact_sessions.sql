SELECT * FROM {fact_sessions of whole_log}
