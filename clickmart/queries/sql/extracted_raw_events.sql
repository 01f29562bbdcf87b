-- The extracted events that fit the raw table, in its types.
SELECT
    event_date::INTEGER AS event_date,
    event_time,
    nullif(event_name, '') AS event_name,
    nullif(user_pseudo_id, '') AS user_pseudo_id,
    session_id,
    nullif(COLUMNS('^(device_category|operating_system|country|city|traffic_.*)$'), '') AS '\1',
    try_cast(purchase_revenue::VARCHAR AS DECIMAL(18, 2)) AS purchase_revenue,
    try_cast(total_item_quantity AS INTEGER) AS total_item_quantity
FROM {extract_funnel_events} AS flat
WHERE regexp_full_match(flat.event_date, '[+-]?\d+')
    AND try_cast(flat.event_date AS INTEGER) IS NOT NULL
    AND (flat.purchase_revenue IS NULL OR abs(flat.purchase_revenue) < 1e16)
    AND coalesce(flat.total_item_quantity, 0) BETWEEN -2147483648 AND 2147483647
    AND greatest(0, length(flat.event_name), length(flat.device_category),
        length(flat.operating_system)) <= 50
    AND greatest(0, length(flat.user_pseudo_id), length(flat.country), length(flat.city),
        length(flat.traffic_source), length(flat.traffic_medium)) <= 100
