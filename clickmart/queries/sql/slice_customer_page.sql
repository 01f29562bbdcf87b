WITH selected AS (
    SELECT customers.*, ltv_segment
    FROM {dim_customers} AS customers JOIN {ltv_segments} USING (customer_id)
    WHERE coalesce(main_country IN ('Veldovia', 'North Pellavia'), true) AND customer_id IN (
        SELECT customer_id FROM {sessions_with_traffic}
        WHERE coalesce(traffic_medium IN ('organic', 'referral'), true)
    )
)
SELECT
    'top' AS visual, ltv_segment, total_orders, lifetime_value,
    (row_number() OVER (ORDER BY lifetime_value DESC, customer_id))::INTEGER AS top_rank,
    customer_id, main_country, 1::BIGINT AS customers, lifetime_value AS total_value
FROM selected
QUALIFY top_rank <= 200
UNION ALL BY NAME
SELECT
    'distribution' AS visual, ltv_segment, count(*) AS customers, sum(lifetime_value) AS total_value
FROM selected GROUP BY ltv_segment
UNION ALL BY NAME
SELECT
    'scatter' AS visual, total_orders, lifetime_value,
    count(*) AS customers, sum(lifetime_value) AS total_value
FROM selected GROUP BY total_orders, lifetime_value
