WITH events AS {visit_events}, visits AS (
    SELECT customer_id, session_id, event_time AS start_time, traffic_source, traffic_medium
    FROM events
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, session_id ORDER BY event_time, traffic_source, traffic_medium
    ) = 1
), purchases AS MATERIALIZED (
    SELECT row_number() OVER () AS purchase_no, customer_id AS buyer, event_time, purchase_revenue
    FROM events WHERE event_name = 'purchase'
), touches AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY purchase_no ORDER BY start_time, session_id) AS touch_no,
        count(*) OVER (PARTITION BY purchase_no) AS touch_count
    FROM visits LEFT JOIN purchases ON customer_id = buyer AND start_time <= event_time
)
SELECT
    traffic_source,
    traffic_medium,
    coalesce(sum(purchase_revenue) FILTER (touch_no = 1), 0) AS first_touch_revenue,
    coalesce(sum(purchase_revenue) FILTER (touch_no = touch_count), 0) AS last_touch_revenue,
    coalesce(fsum(purchase_revenue::DOUBLE / touch_count), 0) AS linear_revenue
FROM touches
GROUP BY ALL
