SELECT
    ltv_sort,
    ltv_segment,
    count(*) AS customers,
    min(lifetime_value) AS min_value,
    max(lifetime_value) AS max_value,
    sum(lifetime_value) AS total_value,
    round(
        (10000000 * total_value)::HUGEINT
        // nullif((100 * sum(total_value) OVER ())::HUGEINT, 0) / 10
    ) / 100 AS value_share_pct
FROM {ltv_segments}
GROUP BY ltv_sort, ltv_segment
