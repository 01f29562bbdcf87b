WITH buyers AS (
    SELECT user_pseudo_id AS customer_id, list_sort(list(DISTINCT epoch_us(event_time))) AS orders
    FROM raw_events
    WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    main_country,
    count(*) AS buyers,
    count(*) FILTER (len(orders) = 1) AS one_time_buyers,
    one_time_buyers / count(*) / (SELECT nullif(avg((len(orders) = 1)::INTEGER), 0) FROM buyers)
        AS one_time_index,
    median((orders[2] - orders[1]) / 86400e6) AS median_days_to_second
FROM buyers JOIN {dim_customers} USING (customer_id)
GROUP BY main_country
