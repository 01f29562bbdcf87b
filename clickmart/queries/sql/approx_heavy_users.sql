SELECT
    user_pseudo_id AS customer_id,
    count(*) AS approx_events,
    (sum(count(*)) OVER ())::BIGINT AS total_events
FROM raw_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
QUALIFY 10000 * approx_events >= total_events
