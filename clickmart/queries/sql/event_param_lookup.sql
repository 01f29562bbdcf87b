WITH found AS (
    SELECT
        event_timestamp, event_name, user_pseudo_id,
        [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'] AS sessions,
        [p.value.string_value FOR p IN event_params IF p.key = 'page_location'] AS pages,
        [p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'] AS times,
        [p.value.double_value FOR p IN event_params IF p.key = 'value'] AS amounts
    FROM event_export
)
SELECT
    event_timestamp, event_name, user_pseudo_id,
    if(len(sessions) = 1, sessions[1], NULL) AS session_id,
    if(len(pages) = 1, pages[1], NULL) AS page_location,
    if(len(times) = 1, times[1], NULL) AS engagement_time_msec,
    if(len(amounts) = 1, amounts[1], NULL) AS event_value,
    greatest(0, len(sessions), len(pages), len(times), len(amounts)) > 1 AS repeated_key
FROM found
