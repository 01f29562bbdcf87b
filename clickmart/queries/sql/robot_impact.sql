WITH robots AS (
    SELECT customer_id FROM {approx_heavy_users} WHERE 100 * approx_events >= total_events
), events AS (
    SELECT *, unnest(['all', if(user_pseudo_id IN (FROM robots), 'robots', 'others')]) AS visitors
    FROM {stage_events}
), sessions AS (
    SELECT
        visitors,
        session_id,
        max(if(event_name = 'view_item', 1, 0)) AS is_view_item,
        max(if(event_name = 'add_to_cart', 1, 0)) AS is_add_to_cart,
        max(if(event_name = 'begin_checkout', 1, 0)) AS is_begin_checkout,
        max(if(event_name = 'purchase', 1, 0)) AS is_purchase,
        sum(purchase_revenue) AS session_revenue
    FROM events
    GROUP BY ALL
)
SELECT
    visitors,
    count(session_id) AS total_sessions,
    sum(is_view_item)::BIGINT AS view_item,
    sum(is_add_to_cart)::BIGINT AS add_to_cart,
    sum(is_begin_checkout)::BIGINT AS begin_checkout,
    sum(is_purchase)::BIGINT AS purchases,
    round(100000 * purchases // nullif(total_sessions, 0) / 10) / 100 AS conversion_rate_pct,
    sum(session_revenue) AS total_revenue
FROM sessions
GROUP BY visitors
