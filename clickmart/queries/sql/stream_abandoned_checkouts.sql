WITH events AS {visit_events of delivered_events}, checkouts AS (
    SELECT customer_id, session_id, max(event_time) AS checkout_time
    FROM events WHERE event_name = 'begin_checkout' GROUP BY ALL
)
SELECT * FROM checkouts
WHERE NOT EXISTS (
    SELECT * FROM events
    WHERE event_name = 'purchase'
        AND events.customer_id = checkouts.customer_id
        AND epoch_us(event_time) - epoch_us(checkout_time) BETWEEN 0 AND 3600000000
)
