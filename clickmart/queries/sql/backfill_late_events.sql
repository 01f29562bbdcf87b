WITH days AS (
    SELECT event_date, count(DISTINCT [session_id]) AS sessions_refreshed
    FROM {judged_loads} WHERE NOT is_admitted GROUP BY ALL
), earlier AS (
    SELECT event_date AS day, count(*) AS events, sum(purchase_revenue) AS revenue
    FROM {admitted_log} GROUP BY ALL
), later AS (
    SELECT event_date AS day, count(*) AS events, sum(purchase_revenue) AS revenue
    FROM {whole_log} GROUP BY ALL
)
SELECT
    event_date,
    coalesce(earlier.events, 0) AS rows_before,
    later.events AS rows_after,
    coalesce(earlier.revenue, 0) AS revenue_before,
    coalesce(later.revenue, 0) AS revenue_after,
    sessions_refreshed
FROM days
JOIN later ON event_date IS NOT DISTINCT FROM later.day
LEFT JOIN earlier ON event_date IS NOT DISTINCT FROM earlier.day
