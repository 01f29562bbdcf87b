SELECT
    customer_id, main_country, lifetime_value, total_orders,
    count(session_id) AS total_sessions,
    sum(is_purchase)::BIGINT AS total_purchases,
    sum(session_revenue) AS total_revenue,
    round(100000 * total_purchases // nullif(total_sessions, 0) / 10) / 100 AS conversion_rate_pct
FROM {customers_with_sessions}
GROUP BY customer_id, main_country, lifetime_value, total_orders
ORDER BY lifetime_value DESC, customer_id NULLS LAST
LIMIT 200
