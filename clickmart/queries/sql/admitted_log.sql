-- The history and the delivered rows that incremental staging takes.
SELECT NULL::INTEGER AS load_no, * FROM raw_events
UNION ALL
SELECT * EXCLUDE (mark, is_admitted) FROM {judged_loads} WHERE is_admitted
