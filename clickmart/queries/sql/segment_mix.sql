SELECT
    dimension, member, ltv_segment,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT session_id) AS sessions,
    round(100000 * customers // sum(customers) OVER (PARTITION BY dimension, member) / 10) / 100
        AS customer_share_pct
FROM {described_sessions}
UNPIVOT INCLUDE NULLS (member FOR dimension IN (traffic_source, device_category, main_country))
GROUP BY dimension, member, ltv_segment
