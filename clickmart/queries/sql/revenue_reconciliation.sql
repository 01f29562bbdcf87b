WITH totals AS (
    SELECT
        (SELECT coalesce(sum(purchase_revenue), 0) FROM {stage_events}
            WHERE event_name = 'purchase') AS purchase_event_revenue,
        (SELECT coalesce(sum(purchase_revenue), 0) FROM {stage_events}) AS staged_revenue,
        (SELECT coalesce(sum(session_revenue), 0) FROM {fact_sessions}) AS session_revenue,
        (SELECT coalesce(sum(lifetime_value), 0) FROM {dim_customers}) AS customer_revenue
)
SELECT *, session_revenue - purchase_event_revenue AS difference, difference = 0 AS reconciled
FROM totals
