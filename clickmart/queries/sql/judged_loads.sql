-- Delivered rows with the latest time seen before their load, and whether they are later.
WITH marks AS (
    SELECT load_no, greatest(
        (SELECT max(event_time) FROM raw_events),
        (SELECT max(event_time) FROM raw_event_loads AS lower WHERE lower.load_no < loads.load_no)
    ) AS mark
    FROM (SELECT DISTINCT load_no FROM raw_event_loads) AS loads
)
SELECT *, mark IS NULL OR (event_time IS NOT NULL AND event_time > mark) AS is_admitted
FROM raw_event_loads JOIN marks USING (load_no)
