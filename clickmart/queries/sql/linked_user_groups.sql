WITH RECURSIVE uses AS (
    SELECT DISTINCT user_pseudo_id AS customer_id, session_id
    FROM raw_events
    WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT one.customer_id, other.customer_id AS neighbour
    FROM uses AS one JOIN uses AS other USING (session_id)
    WHERE one.customer_id <> other.customer_id
), reachable (customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM links
    UNION
    SELECT neighbour, origin FROM reachable JOIN links USING (customer_id) WHERE origin < neighbour
), members AS (
    SELECT customer_id, min(origin) AS group_id FROM reachable GROUP BY ALL
)
SELECT
    customer_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_users,
    group_sessions,
    sum(lifetime_value) OVER (PARTITION BY group_id) AS group_value
FROM members
JOIN {dim_customers} USING (customer_id)
JOIN (
    SELECT group_id, count(DISTINCT session_id) AS group_sessions
    FROM members JOIN uses USING (customer_id) GROUP BY ALL
) USING (group_id)
