SELECT
    customer_id, traffic_sk, main_country, lifetime_value,
    count(session_id) AS total_sessions,
    sum(is_purchase)::BIGINT AS purchases,
    sum(session_revenue) AS total_revenue
FROM {fact_sessions} JOIN {dim_customers} USING (customer_id)
GROUP BY ALL
