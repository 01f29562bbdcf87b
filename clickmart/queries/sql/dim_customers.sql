SELECT
    user_pseudo_id AS customer_id,
    max(country) AS main_country,
    sum(purchase_revenue) AS lifetime_value,
    count(*) FILTER (event_name = 'purchase') AS total_orders
FROM {stage_events}
GROUP BY ALL
