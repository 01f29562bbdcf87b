SELECT
    main_country,
    traffic_source,
    count(session_id) AS total_sessions,
    sum(is_view_item)::BIGINT AS view_item,
    sum(is_add_to_cart)::BIGINT AS add_to_cart,
    sum(is_begin_checkout)::BIGINT AS begin_checkout,
    sum(is_purchase)::BIGINT AS purchases,
    round(100000 * purchases // nullif(total_sessions, 0) / 10) / 100 AS conversion_rate_pct,
    sum(session_revenue) AS total_revenue
FROM {fact_sessions of november_events}
JOIN {dim_traffic} USING (traffic_sk)
JOIN {dim_customers} USING (customer_id)
JOIN {ltv_segments} USING (customer_id)
WHERE device_category IN ('mobile', 'tablet')
    AND traffic_medium IN ('organic', 'referral')
    AND ltv_segment IN ('High', 'VIP')
GROUP BY main_country, traffic_source
