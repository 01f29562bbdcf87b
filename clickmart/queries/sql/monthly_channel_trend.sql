WITH months AS (
    SELECT
        traffic_source,
        traffic_medium,
        date_trunc('month', session_day)::DATE AS month_start,
        count(session_id) AS total_sessions,
        sum(is_view_item)::BIGINT AS view_item,
        sum(is_add_to_cart)::BIGINT AS add_to_cart,
        sum(is_begin_checkout)::BIGINT AS begin_checkout,
        sum(is_purchase)::BIGINT AS purchases,
        round(100000 * purchases // nullif(total_sessions, 0) / 10) / 100 AS conversion_rate_pct,
        sum(session_revenue) AS total_revenue
    FROM {dated_sessions} JOIN {dim_traffic} USING (traffic_sk)
    GROUP BY traffic_source, traffic_medium, month_start
)
SELECT
    months.*,
    months.total_sessions - earlier.total_sessions AS sessions_change,
    months.purchases - earlier.purchases AS purchases_change,
    months.total_revenue - earlier.total_revenue AS revenue_change
FROM months LEFT JOIN months AS earlier
    ON months.traffic_source IS NOT DISTINCT FROM earlier.traffic_source
    AND months.traffic_medium IS NOT DISTINCT FROM earlier.traffic_medium
    AND months.month_start = earlier.month_start + INTERVAL 1 MONTH
