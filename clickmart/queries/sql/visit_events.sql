-- Staged events that belong to a visit and have a time.
SELECT * RENAME (user_pseudo_id AS customer_id),
    list_position(
        ['session_start', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase'], event_name
    ) AS stage_no
FROM {stage_events}
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
