WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY events) > 1 AS is_surplus FROM raw_events AS events
)
SELECT
    event_date,
    event_name,
    count(*) AS event_count,
    count(*) FILTER (NOT is_surplus) AS distinct_events,
    count(*) FILTER (is_surplus) AS surplus_events,
    coalesce(sum(purchase_revenue) FILTER (is_surplus), 0) AS surplus_revenue
FROM numbered
GROUP BY ALL
