SELECT count(*) AS sessions_checkout_no_cart FROM (
    SELECT session_id FROM raw_events WHERE event_name = 'begin_checkout'
    EXCEPT
    SELECT session_id FROM raw_events WHERE event_name = 'add_to_cart'
)
