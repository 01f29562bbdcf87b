WITH events AS (
    SELECT *, min(user_pseudo_id) OVER (PARTITION BY session_id) AS credited_customer
    FROM {stage_events}
    WHERE session_id IS NOT NULL AND user_pseudo_id IS NOT NULL
)
SELECT
    session_id,
    count(DISTINCT user_pseudo_id) AS user_count,
    credited_customer,
    count(*) AS event_count,
    sum(purchase_revenue) AS revenue,
    sum(purchase_revenue) FILTER (user_pseudo_id <> credited_customer) AS miscredited_revenue
FROM events
GROUP BY ALL
HAVING user_count > 1
