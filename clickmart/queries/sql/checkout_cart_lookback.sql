WITH events AS {visit_events}, checkouts AS (
    SELECT customer_id, session_id, min(event_time) AS checkout_time
    FROM events
    WHERE event_name IN ('add_to_cart', 'begin_checkout')
    GROUP BY ALL
    HAVING bool_and(event_name = 'begin_checkout')
)
SELECT checkouts.*, carts.event_time AS cart_time, carts.session_id AS cart_session_id
FROM checkouts
LEFT JOIN (SELECT * FROM events WHERE event_name = 'add_to_cart') AS carts
    ON carts.customer_id = checkouts.customer_id AND carts.event_time < checkout_time
QUALIFY row_number() OVER (
    PARTITION BY checkouts.customer_id, checkouts.session_id
    ORDER BY cart_time DESC, cart_session_id
) = 1
