WITH devices AS (
    SELECT
        device_category,
        count(session_id) AS total_sessions,
        sum(is_view_item)::BIGINT AS view_item,
        sum(is_add_to_cart)::BIGINT AS add_to_cart,
        sum(is_begin_checkout)::BIGINT AS begin_checkout,
        sum(is_purchase)::BIGINT AS purchases,
        round(100000 * purchases // nullif(total_sessions, 0) / 10) / 100 AS conversion_rate_pct,
        sum(session_revenue) AS total_revenue
    FROM {fact_sessions}
    GROUP BY device_category
)
SELECT
    *,
    round(100000 * purchases // nullif(sum(purchases) OVER (), 0) / 10) / 100 AS purchase_share_pct,
    round(
        (10000000 * total_revenue)::HUGEINT
        // nullif((100 * sum(total_revenue) OVER ())::HUGEINT, 0) / 10
    ) / 100 AS revenue_share_pct
FROM devices
