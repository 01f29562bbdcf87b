WITH events AS (
    SELECT *, [entry FOR entry IN event_params IF entry.key = 'ga_session_id'] AS ids
    FROM event_export
)
SELECT
    event_date,
    make_timestamptz(event_timestamp) AS event_time,
    event_name,
    user_pseudo_id,
    ids[1].value.int_value AS session_id,
    device.category AS device_category,
    device.operating_system AS operating_system,
    geo.country AS country,
    geo.city AS city,
    events.traffic_source.source AS traffic_source,
    events.traffic_source.medium AS traffic_medium,
    ecommerce.purchase_revenue AS purchase_revenue,
    ecommerce.total_item_quantity AS total_item_quantity
FROM events
WHERE coalesce(len(ids), 0) <= 1
