SELECT
    rebuilt.session_id,
    if(kept.traffic_sk IS NULL, 'missing', concat_ws(
        ', ',
        if(kept.customer_id IS DISTINCT FROM rebuilt.customer_id, 'customer_id', NULL),
        if(kept.traffic_sk <> rebuilt.traffic_sk, 'traffic_sk', NULL),
        if(kept.device_category IS DISTINCT FROM rebuilt.device_category, 'device_category', NULL),
        if(kept.is_session_start <> rebuilt.is_session_start, 'is_session_start', NULL),
        if(kept.is_view_item <> rebuilt.is_view_item, 'is_view_item', NULL),
        if(kept.is_add_to_cart <> rebuilt.is_add_to_cart, 'is_add_to_cart', NULL),
        if(kept.is_begin_checkout <> rebuilt.is_begin_checkout, 'is_begin_checkout', NULL),
        if(kept.is_purchase <> rebuilt.is_purchase, 'is_purchase', NULL),
        if(kept.session_revenue <> rebuilt.session_revenue, 'session_revenue', NULL)
    )) AS drift,
    rebuilt.session_revenue - coalesce(kept.session_revenue, 0) AS revenue_gap
FROM {fact_sessions of whole_log} AS rebuilt
LEFT JOIN {incremental_sessions} AS kept ON kept.session_id IS NOT DISTINCT FROM rebuilt.session_id
WHERE drift <> ''
