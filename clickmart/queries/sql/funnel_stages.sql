WITH counted AS (
    SELECT stage_no, stage, count(DISTINCT session_id) AS sessions
    FROM raw_events RIGHT JOIN {stage_names} ON event_name = stage
    GROUP BY ALL
), compared AS (
    SELECT *, first(sessions) OVER funnel AS starts, lag(sessions) OVER funnel AS previous
    FROM counted
    WINDOW funnel AS (ORDER BY stage_no)
)
SELECT
    stage_no, stage, sessions,
    round(100000 * sessions // nullif(starts, 0) / 10) / 100 AS share_of_starts_pct,
    round(100000 * (previous - sessions) // nullif(previous, 0) / 10) / 100 AS drop_off_pct
FROM compared
