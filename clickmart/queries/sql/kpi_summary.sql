SELECT
    total_revenue,
    total_sessions,
    purchases,
    overall_conversion_pct AS conversion_rate_pct,
    round((1000 * total_revenue)::HUGEINT // nullif(purchases, 0) / 10) / 100 AS avg_order_value,
    round((1000 * total_revenue)::HUGEINT // nullif(total_sessions, 0) / 10) / 100
        AS revenue_per_session
FROM {funnel_summary}
