WITH instants AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER by_time) AS pause
    FROM (SELECT DISTINCT user_pseudo_id, event_time FROM raw_events WHERE event_time IS NOT NULL)
    WINDOW by_time AS (PARTITION BY user_pseudo_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000000) OVER by_time AS visit_no
    FROM instants
    WINDOW by_time AS (PARTITION BY user_pseudo_id ORDER BY event_time)
)
SELECT
    user_pseudo_id AS customer_id,
    visit_no,
    min(event_time) AS start_time,
    max(event_time) AS end_time,
    count(*) AS event_count,
    count(DISTINCT session_id) AS session_ids,
    count(*) FILTER (session_id IS NULL) AS events_without_id,
    coalesce(sum(purchase_revenue), 0) AS revenue
FROM raw_events JOIN numbered USING (user_pseudo_id, event_time)
GROUP BY ALL
