SELECT
    try_cast(f[1] AS INTEGER) AS event_date,
    try_cast(replace(f[2], ' UTC', '') || '+00' AS TIMESTAMPTZ) AS event_time,
    f[3] AS event_name,
    f[4] AS user_pseudo_id,
    try_cast(f[5] AS BIGINT) AS session_id,
    f[6] AS device_category,
    f[7] AS operating_system,
    f[8] AS country,
    f[9] AS city,
    f[10] AS traffic_source,
    f[11] AS traffic_medium,
    try_cast(f[12] AS DECIMAL(18, 2)) AS purchase_revenue,
    try_cast(f[13] AS INTEGER) AS total_item_quantity
FROM {judged_records}
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
