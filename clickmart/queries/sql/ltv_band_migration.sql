WITH events AS (
    SELECT
        user_pseudo_id,
        purchase_revenue,
        date_trunc('month', make_timestamp(epoch_us(event_time))::DATE)::DATE AS event_month
    FROM {stage_events}
    WHERE user_pseudo_id IS NOT NULL AND event_time IS NOT NULL
), banded AS (
    SELECT
        month_start,
        user_pseudo_id,
        coalesce(sum(purchase_revenue) FILTER (event_month = month_start), 0) AS earned,
        ['Low', 'Mid', 'High', 'VIP'][
            ntile(4) OVER (PARTITION BY month_start ORDER BY sum(purchase_revenue), user_pseudo_id)
        ] AS to_segment
    FROM (SELECT DISTINCT event_month AS month_start FROM events)
    JOIN events ON event_month <= month_start
    GROUP BY month_start, user_pseudo_id
), moves AS (
    SELECT *, lag(to_segment, 1, 'New') OVER (PARTITION BY user_pseudo_id ORDER BY month_start)
        AS from_segment
    FROM banded
)
SELECT month_start, from_segment, to_segment, count(*) AS customers, sum(earned) AS revenue
FROM moves
GROUP BY ALL
