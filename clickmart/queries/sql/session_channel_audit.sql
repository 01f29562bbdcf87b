WITH entries AS (
    SELECT session_id, traffic_source, traffic_medium, traffic_sk AS entry_sk
    FROM {keyed_events}
    QUALIFY row_number() OVER (
        PARTITION BY session_id ORDER BY event_time, traffic_source, traffic_medium
    ) = 1
)
SELECT
    traffic_source,
    traffic_medium,
    count(*) AS sessions,
    sum(session_revenue) AS revenue,
    count(*) FILTER (traffic_sk <> entry_sk) AS reassigned_sessions,
    coalesce(sum(session_revenue) FILTER (traffic_sk <> entry_sk), 0) AS reassigned_revenue
FROM entries JOIN {fact_sessions} USING (session_id)
GROUP BY ALL
