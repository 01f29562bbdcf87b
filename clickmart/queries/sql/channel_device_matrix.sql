SELECT
    traffic_source,
    traffic_medium,
    max(total_sessions) FILTER (device_category = 'desktop') AS desktop_sessions,
    max(conversion_rate_pct) FILTER (device_category = 'desktop') AS desktop_conversion_pct,
    max(total_revenue) FILTER (device_category = 'desktop') AS desktop_revenue,
    max(total_sessions) FILTER (device_category = 'mobile') AS mobile_sessions,
    max(conversion_rate_pct) FILTER (device_category = 'mobile') AS mobile_conversion_pct,
    max(total_revenue) FILTER (device_category = 'mobile') AS mobile_revenue,
    max(total_sessions) FILTER (device_category = 'tablet') AS tablet_sessions,
    max(conversion_rate_pct) FILTER (device_category = 'tablet') AS tablet_conversion_pct,
    max(total_revenue) FILTER (device_category = 'tablet') AS tablet_revenue
FROM {channel_device_performance}
GROUP BY ALL
