WITH views AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS viewers
    FROM (
        SELECT DISTINCT user_pseudo_id, page FROM {page_events}
        WHERE event_name = 'view_item' AND user_pseudo_id IS NOT NULL AND contains(page, '/goods/')
    )
), pairs AS (
    SELECT
        own.page,
        other.page AS related_page,
        count(*) AS shared_viewers,
        count(*) / (max(own.viewers + other.viewers) - count(*)) AS similarity
    FROM views AS own JOIN views AS other USING (user_pseudo_id)
    WHERE own.page <> other.page
    GROUP BY own.page, other.page
)
SELECT
    page,
    (row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page))::INTEGER
        AS related_rank,
    related_page, shared_viewers, similarity
FROM pairs
QUALIFY related_rank <= 10
