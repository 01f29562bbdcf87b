SELECT
    main_country,
    round((1000 * sum(lifetime_value))::HUGEINT // count(*) / 10) / 100 AS avg_ltv,
    round(1000 * sum(total_orders) // count(*) / 10) / 100 AS avg_total_orders,
    count(session_id) AS total_sessions,
    sum(is_view_item)::BIGINT AS view_item,
    sum(is_add_to_cart)::BIGINT AS add_to_cart,
    sum(is_begin_checkout)::BIGINT AS begin_checkout,
    sum(is_purchase)::BIGINT AS purchases,
    round(100000 * purchases // nullif(total_sessions, 0) / 10) / 100 AS conversion_rate_pct,
    sum(session_revenue) AS total_revenue,
    round((1000 * total_revenue)::HUGEINT // nullif(purchases, 0) / 10) / 100 AS avg_order_value
FROM {customers_with_sessions}
GROUP BY main_country
ORDER BY total_revenue DESC NULLS LAST
