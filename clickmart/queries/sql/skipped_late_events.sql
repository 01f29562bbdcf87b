SELECT
    load_no,
    mark,
    count(*) AS received,
    count(*) FILTER (is_admitted) AS admitted,
    count(*) FILTER (event_time < mark) AS late,
    count(*) FILTER (event_time = mark) AS at_mark,
    count(*) FILTER (NOT is_admitted AND event_time IS NULL) AS untimed,
    count(*) FILTER (NOT is_admitted AND seen_before) AS resent,
    coalesce(sum(purchase_revenue) FILTER (NOT is_admitted AND NOT seen_before), 0) AS lost_revenue
FROM {compared_loads}
GROUP BY ALL
