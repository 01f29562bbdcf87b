SELECT customers.*, last_seen
FROM {dim_customers of whole_log} AS customers
JOIN (SELECT user_pseudo_id, max(event_time) AS last_seen FROM {whole_log} GROUP BY ALL)
    ON customer_id IS NOT DISTINCT FROM user_pseudo_id
