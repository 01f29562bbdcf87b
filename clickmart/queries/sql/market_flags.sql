SELECT
    main_country,
    total_sessions,
    coalesce(purchases, 0) AS purchases,
    avg_ltv,
    total_sessions >= 10 AND coalesce(purchases, 0) = 0 AS zero_conversion,
    avg_ltv >= 9.5 AND 100 * total_sessions < sum(total_sessions) OVER () AS high_value_niche
FROM {country_performance}
