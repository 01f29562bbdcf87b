SELECT * REPLACE (
    nullif(device_category, '(not set)') AS device_category,
    nullif(operating_system, '(not set)') AS operating_system,
    nullif(country, '(not set)') AS country,
    nullif(city, '(not set)') AS city,
    CASE
        WHEN traffic_source IN ('(data deleted)', '<Other>') THEN 'Unknown'
        WHEN traffic_source = '(direct)' THEN 'Direct'
        ELSE traffic_source
    END AS traffic_source,
    if(traffic_medium IN ('(data deleted)', '(none)', '<Other>'), 'Unknown', traffic_medium)
        AS traffic_medium,
    coalesce(purchase_revenue, 0) AS purchase_revenue,
    coalesce(total_item_quantity, 0) AS total_item_quantity
)
FROM raw_events
