SELECT total_orders, lifetime_value, count(*) AS customers FROM {dim_customers} GROUP BY ALL
