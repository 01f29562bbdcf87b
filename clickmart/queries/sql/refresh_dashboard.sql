SELECT 'kpi_summary' AS table_name, 1 AS page, count(*) AS row_count, sum(total_revenue) AS revenue
FROM {kpi_summary}
UNION ALL SELECT 'funnel_stages', 1, count(*), NULL FROM {funnel_stages}
UNION ALL SELECT 'device_breakdown', 1, count(*), sum(total_revenue) FROM {device_breakdown}
UNION ALL SELECT 'revenue_by_country', 1, count(*), sum(total_revenue) FROM {revenue_by_country}
UNION ALL SELECT 'channel_performance', 2, count(*), sum(total_revenue) FROM {channel_performance}
UNION ALL SELECT 'channel_device_matrix', 2, count(*), NULL FROM {channel_device_matrix}
UNION ALL SELECT 'ltv_distribution', 3, count(*), NULL FROM {ltv_distribution}
UNION ALL SELECT 'ltv_vs_orders', 3, count(*), NULL FROM {ltv_vs_orders}
UNION ALL SELECT 'top_customers', 3, count(*), sum(total_revenue) FROM {top_customers}
