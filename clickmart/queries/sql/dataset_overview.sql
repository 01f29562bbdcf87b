SELECT
    count(*) AS event_count,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT user_pseudo_id) AS user_count,
    coalesce(sum(purchase_revenue), 0) AS total_revenue,
    min(event_date) AS first_date,
    max(event_date) AS last_date
FROM raw_events
