WITH firsts AS (
    SELECT user_pseudo_id AS customer_id, traffic_source, traffic_medium
    FROM {stage_events}
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id ORDER BY event_time, traffic_source, traffic_medium
    ) = 1
)
SELECT
    traffic_source,
    traffic_medium,
    count(*) AS customers,
    count(*) FILTER (total_orders >= 1) AS buyers,
    count(*) FILTER (total_orders >= 2) AS repeat_buyers,
    count(*) FILTER (ltv_segment = 'VIP') AS vip_customers,
    sum(lifetime_value) AS total_value,
    total_value::DOUBLE / customers AS avg_ltv
FROM firsts
JOIN {dim_customers} USING (customer_id)
JOIN {ltv_segments} USING (customer_id, lifetime_value)
GROUP BY traffic_source, traffic_medium
