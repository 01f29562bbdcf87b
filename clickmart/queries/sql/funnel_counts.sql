SELECT
    count(DISTINCT session_id) FILTER (event_name = 'session_start') AS sessions,
    count(DISTINCT session_id) FILTER (event_name = 'view_item') AS viewed_item,
    count(DISTINCT session_id) FILTER (event_name = 'add_to_cart') AS added_to_cart,
    count(DISTINCT session_id) FILTER (event_name = 'begin_checkout') AS began_checkout,
    count(DISTINCT session_id) FILTER (event_name = 'purchase') AS purchased
FROM raw_events
