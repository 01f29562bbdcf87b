SELECT customer_id, lifetime_value, ['Low', 'Mid', 'High', 'VIP'][ltv_sort] AS ltv_segment, ltv_sort
FROM (
    SELECT *, (ntile(4) OVER (ORDER BY lifetime_value, customer_id NULLS LAST))::INTEGER AS ltv_sort
    FROM {dim_customers}
)
