WITH modes AS (
    SELECT user_pseudo_id, country, count(*) AS events
    FROM {stage_events}
    WHERE country IS NOT NULL
    GROUP BY user_pseudo_id, country
    QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY events DESC, country) = 1
)
SELECT
    customer_id,
    country AS modal_country,
    coalesce(events, 0) AS country_events,
    country IS DISTINCT FROM main_country AS differs
FROM {dim_customers} LEFT JOIN modes ON customer_id IS NOT DISTINCT FROM user_pseudo_id
