SELECT
    session_id,
    min(user_pseudo_id) AS customer_id,
    min(traffic_sk) AS traffic_sk,
    max(device_category) AS device_category,
    (count(*) FILTER (event_name = 'session_start') > 0)::INTEGER AS is_session_start,
    (count(*) FILTER (event_name = 'view_item') > 0)::INTEGER AS is_view_item,
    (count(*) FILTER (event_name = 'add_to_cart') > 0)::INTEGER AS is_add_to_cart,
    (count(*) FILTER (event_name = 'begin_checkout') > 0)::INTEGER AS is_begin_checkout,
    (count(*) FILTER (event_name = 'purchase') > 0)::INTEGER AS is_purchase,
    sum(purchase_revenue) AS session_revenue
FROM {keyed_events}
GROUP BY session_id
