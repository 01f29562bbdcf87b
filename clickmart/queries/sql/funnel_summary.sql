SELECT
    count(session_id) AS total_sessions,
    sum(is_session_start)::BIGINT AS session_starts,
    sum(is_view_item)::BIGINT AS view_item,
    sum(is_add_to_cart)::BIGINT AS add_to_cart,
    sum(is_begin_checkout)::BIGINT AS begin_checkout,
    sum(is_purchase)::BIGINT AS purchases,
    round(100000 * view_item // nullif(total_sessions, 0) / 10) / 100 AS view_rate_pct,
    round(100000 * add_to_cart // nullif(view_item, 0) / 10) / 100 AS add_to_cart_rate_pct,
    round(100000 * begin_checkout // nullif(add_to_cart, 0) / 10) / 100 AS checkout_rate_pct,
    round(100000 * purchases // nullif(begin_checkout, 0) / 10) / 100 AS purchase_rate_pct,
    round(100000 * purchases // nullif(total_sessions, 0) / 10) / 100 AS overall_conversion_pct,
    sum(session_revenue) AS total_revenue
FROM {fact_sessions}
