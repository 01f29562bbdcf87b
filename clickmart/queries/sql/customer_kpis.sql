SELECT
    customer_id, lifetime_value, total_orders,
    count(session_id) AS total_sessions,
    coalesce(sum(is_purchase), 0)::BIGINT AS total_purchases,
    coalesce(sum(session_revenue), 0) AS total_revenue,
    total_purchases / nullif(total_sessions, 0) AS purchase_frequency,
    total_revenue::DOUBLE / nullif(total_purchases, 0) AS avg_order_value,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0) AS revenue_share,
    rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM {customers_with_sessions}
GROUP BY customer_id, lifetime_value, total_orders
