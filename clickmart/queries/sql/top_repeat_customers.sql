SELECT * FROM {dim_customers}
WHERE total_orders >= 2
ORDER BY lifetime_value DESC, customer_id NULLS LAST
LIMIT 20
