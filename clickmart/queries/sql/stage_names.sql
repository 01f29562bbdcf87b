-- The funnel stages in order.
SELECT * FROM (
    VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'), (4, 'begin_checkout'),
        (5, 'purchase')
) AS stages (stage_no, stage)
