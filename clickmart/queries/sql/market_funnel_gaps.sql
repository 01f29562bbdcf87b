WITH sessions AS (
    SELECT * FROM {fact_sessions} JOIN {dim_customers} USING (customer_id)
    WHERE session_id IS NOT NULL
), eligible AS (
    SELECT *, 'view_item' AS step, is_view_item AS reached FROM sessions
    UNION ALL SELECT *, 'begin_checkout', is_begin_checkout FROM sessions WHERE is_view_item = 1
    UNION ALL SELECT *, 'purchase', is_purchase FROM sessions WHERE is_begin_checkout = 1
), rated AS (
    SELECT *, avg(reached) OVER (PARTITION BY step, traffic_sk, device_category) AS p FROM eligible
)
SELECT
    main_country,
    step,
    count(*) AS eligible_sessions,
    sum(reached)::BIGINT AS reached_sessions,
    sum(p) AS expected_sessions,
    (sum(reached) - sum(p)) / nullif(sqrt(sum(p * (1 - p))), 0) AS z_score
FROM rated
GROUP BY main_country, step
