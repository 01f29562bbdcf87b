WITH channels AS (
    SELECT
        traffic_sk, traffic_source, traffic_medium, count(*) AS event_count,
        [lower(trim(traffic_source, ' ')), lower(trim(traffic_medium, ' '))] AS folded
    FROM {keyed_events}
    GROUP BY ALL
)
SELECT
    own.traffic_source,
    own.traffic_medium,
    own.event_count,
    best.traffic_source AS preferred_source,
    best.traffic_medium AS preferred_medium,
    own IS DISTINCT FROM best AS is_variant,
    own.traffic_sk IN (SELECT traffic_sk FROM channels GROUP BY ALL HAVING count(*) > 1)
        AS shares_key
FROM channels AS own
JOIN (
    SELECT DISTINCT ON (folded) * FROM channels
    ORDER BY event_count DESC, traffic_source, traffic_medium
) AS best ON own.folded IS NOT DISTINCT FROM best.folded
WHERE own IS DISTINCT FROM best
    OR own.traffic_sk IN (SELECT traffic_sk FROM channels GROUP BY ALL HAVING count(*) > 1)
