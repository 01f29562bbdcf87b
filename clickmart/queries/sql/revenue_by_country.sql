WITH ranked AS (
    SELECT
        main_country,
        (row_number() OVER by_revenue)::INTEGER AS revenue_rank,
        revenue,
        sum(revenue) OVER by_revenue AS so_far,
        sum(revenue) OVER () AS whole
    FROM (SELECT main_country, coalesce(total_revenue, 0) AS revenue FROM {country_performance})
    WINDOW by_revenue AS (ORDER BY revenue DESC, main_country NULLS LAST)
)
SELECT
    main_country,
    revenue_rank,
    revenue AS total_revenue,
    round(
        (10000000 * revenue)::HUGEINT // nullif((100 * whole)::HUGEINT, 0) / 10
    ) / 100 AS share_pct,
    round(
        (10000000 * so_far)::HUGEINT // nullif((100 * whole)::HUGEINT, 0) / 10
    ) / 100 AS cumulative_share_pct
FROM ranked
