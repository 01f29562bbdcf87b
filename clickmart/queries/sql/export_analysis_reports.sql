WITH records AS (
    SELECT
        'funnel_summary' AS report_name, total_sessions, purchases, total_revenue,
        list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells
    FROM {funnel_summary}
    UNION ALL
    SELECT 'channel_device_performance', total_sessions, purchases, total_revenue,
        list_value(UNPACK(COLUMNS(*)::VARCHAR))
    FROM {channel_device_performance}
    UNION ALL
    SELECT 'country_performance', total_sessions, purchases, total_revenue,
        list_value(UNPACK(COLUMNS(*)::VARCHAR))
    FROM {country_performance}
    UNION ALL
    SELECT 'ltv_segment_performance', total_sessions, purchases, total_revenue,
        list_value(UNPACK(COLUMNS(*)::VARCHAR))
    FROM {ltv_segment_performance}
    UNION ALL
    SELECT 'top_customers', total_sessions, total_purchases, total_revenue,
        list_value(UNPACK(COLUMNS(*)::VARCHAR))
    FROM {top_customers}
), reports (report_name) AS (
    VALUES ('funnel_summary'), ('channel_device_performance'), ('country_performance'),
        ('ltv_segment_performance'), ('top_customers')
)
SELECT
    report_name,
    count(cells) AS row_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    coalesce(sum(total_sessions), 0)::BIGINT AS total_sessions,
    coalesce(sum(purchases), 0)::BIGINT AS purchases,
    coalesce(sum(total_revenue), 0) AS total_revenue
FROM reports LEFT JOIN records USING (report_name)
GROUP BY report_name
