WITH events AS (
    SELECT
        user_pseudo_id,
        purchase_revenue,
        date_trunc('week', make_timestamp(epoch_us(event_time))::DATE)::DATE AS event_week,
        min(event_week) OVER (PARTITION BY user_pseudo_id) AS cohort_week
    FROM {stage_events}
    WHERE user_pseudo_id IS NOT NULL AND event_time IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_pseudo_id) AS cohort_users FROM events GROUP BY ALL
)
SELECT
    cohort_week,
    ((event_week - cohort_week) // 7)::INTEGER AS week_no,
    cohort_users,
    count(DISTINCT user_pseudo_id) AS active_users,
    active_users / cohort_users AS retention,
    sum(purchase_revenue) AS revenue,
    (sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_no))::DOUBLE / cohort_users
        AS value_per_user
FROM events JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_users
