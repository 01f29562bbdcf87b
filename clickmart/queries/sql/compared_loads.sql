-- Judged deliveries, and whether the history or a lower load had the same row.
WITH delivered AS (
    SELECT *, to_json(row(*COLUMNS(* EXCLUDE (load_no, mark, is_admitted)))) AS content
    FROM {judged_loads}
), history AS (
    SELECT to_json(row(*COLUMNS(*))) AS content FROM raw_events
)
SELECT *, content IN (SELECT content FROM history)
    OR load_no > min(load_no) OVER (PARTITION BY content) AS seen_before
FROM delivered
