SELECT
    traffic_source,
    traffic_medium,
    device_category,
    count(session_id) AS total_sessions,
    sum(is_view_item)::BIGINT AS view_item,
    sum(is_add_to_cart)::BIGINT AS add_to_cart,
    sum(is_begin_checkout)::BIGINT AS begin_checkout,
    sum(is_purchase)::BIGINT AS purchases,
    round(100000 * purchases // nullif(total_sessions, 0) / 10) / 100 AS conversion_rate_pct,
    sum(session_revenue) AS total_revenue
FROM {sessions_with_traffic}
GROUP BY traffic_source, traffic_medium, device_category
ORDER BY total_sessions DESC
