WITH visited AS (
    SELECT
        first(page ORDER BY event_timestamp, page) FILTER (page IS NOT NULL) AS landing_page,
        count(DISTINCT page) AS pages,
        list(event_name) AS event_names
    FROM {page_events}
    WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY user_pseudo_id, session_id
)
SELECT
    landing_page,
    count(*) AS visits,
    count(*) FILTER (pages = 1) AS single_page_visits,
    count(*) FILTER (list_contains(event_names, 'view_item')) AS view_item,
    count(*) FILTER (list_contains(event_names, 'add_to_cart')) AS add_to_cart,
    count(*) FILTER (list_contains(event_names, 'begin_checkout')) AS begin_checkout,
    count(*) FILTER (list_contains(event_names, 'purchase')) AS purchases,
    round(100000 * purchases // visits / 10) / 100 AS conversion_rate_pct
FROM visited
GROUP BY landing_page
