WITH hours AS (
    SELECT
        (epoch_us(mark) - epoch_us(event_time)) // 3600000000 + 1 AS lookback_hours,
        count(*) FILTER (NOT seen_before) AS event_count,
        coalesce(sum(purchase_revenue) FILTER (NOT seen_before), 0) AS revenue,
        count(*) FILTER (seen_before) AS resent_events
    FROM {compared_loads}
    WHERE NOT is_admitted AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, round(
    100000 * sum(event_count) OVER (ORDER BY lookback_hours) // sum(event_count) OVER () / 10
) / 100 AS recovered_pct
FROM hours
