WITH cells AS (
    SELECT
        traffic_source, traffic_medium, device_category,
        count(*) AS total_sessions,
        sum(is_purchase)::BIGINT AS purchases,
        avg(is_purchase) AS conversion,
        1.96 * 1.96 / count(*) AS k,
        sqrt(k * conversion * (1 - conversion) + k * k / 4) AS spread
    FROM {sessions_with_traffic}
    WHERE session_id IS NOT NULL
    GROUP BY traffic_source, traffic_medium, device_category
), overall AS (
    SELECT avg(is_purchase) AS rate FROM {fact_sessions} WHERE session_id IS NOT NULL
)
SELECT
    * EXCLUDE (k, spread),
    if(conversion = 0, 0, (conversion + k / 2 - spread) / (1 + k)) AS conversion_low,
    if(conversion = 1, 1, (conversion + k / 2 + spread) / (1 + k)) AS conversion_high,
    CASE
        WHEN conversion_low > (SELECT rate FROM overall) THEN 'above'
        WHEN conversion_high < (SELECT rate FROM overall) THEN 'below'
        ELSE 'unclear'
    END AS verdict
FROM cells
