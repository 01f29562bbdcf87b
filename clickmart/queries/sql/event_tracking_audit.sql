WITH events AS MATERIALIZED (
    SELECT
        row_number() OVER () AS event_no, event_name, event_params,
        count(*) OVER (PARTITION BY event_name) AS events_of_name
    FROM event_export
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY event_no, entry.key) AS uses
    FROM (SELECT * EXCLUDE (event_params), unnest(event_params) AS entry FROM events)
    WHERE entry IS NOT NULL
)
SELECT
    event_name,
    entry.key AS param_key,
    count(DISTINCT event_no) AS events_with_key,
    count(DISTINCT event_no) FILTER (uses > 1) AS events_repeating_key,
    events_with_key / max(events_of_name) AS coverage,
    count(entry.value.string_value) AS string_values,
    count(entry.value.int_value) AS int_values,
    count(entry.value.double_value) AS double_values,
    count(*) FILTER (
        entry.value.string_value IS NULL AND entry.value.int_value IS NULL
        AND entry.value.double_value IS NULL
    ) AS empty_values
FROM entries
GROUP BY event_name, param_key
