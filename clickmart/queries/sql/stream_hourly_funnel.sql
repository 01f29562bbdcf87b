SELECT
    make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(event_time)))))
        AS hour_start,
    device_category,
    count(*) FILTER (event_name = 'session_start') AS session_starts,
    count(*) FILTER (event_name = 'view_item') AS view_item,
    count(*) FILTER (event_name = 'add_to_cart') AS add_to_cart,
    count(*) FILTER (event_name = 'begin_checkout') AS begin_checkout,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    sum(purchase_revenue) AS total_revenue
FROM {stream_stage_events}
WHERE event_time IS NOT NULL
GROUP BY ALL
