WITH days AS (
    SELECT
        session_day,
        count(session_id) AS total_sessions,
        sum(is_view_item)::BIGINT AS view_item,
        sum(is_add_to_cart)::BIGINT AS add_to_cart,
        sum(is_begin_checkout)::BIGINT AS begin_checkout,
        sum(is_purchase)::BIGINT AS purchases,
        round(100000 * purchases // nullif(total_sessions, 0) / 10) / 100 AS conversion_rate_pct,
        sum(session_revenue) AS total_revenue
    FROM {dated_sessions}
    GROUP BY session_day
)
SELECT *, round(100000 * sum(purchases) OVER week // sum(total_sessions) OVER week / 10) / 100
    AS conversion_7d_pct
FROM days
WINDOW week AS (ORDER BY session_day RANGE INTERVAL 6 DAYS PRECEDING)
