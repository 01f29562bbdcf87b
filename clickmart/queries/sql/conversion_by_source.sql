SELECT
    traffic_source,
    count(DISTINCT session_id) AS total_sessions,
    sum(is_purchase)::BIGINT AS purchases,
    round(100000 * purchases // nullif(total_sessions, 0) / 10) / 10000 AS cvr
FROM {sessions_with_traffic}
GROUP BY traffic_source
ORDER BY cvr DESC NULLS LAST
