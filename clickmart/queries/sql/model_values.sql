-- How often each tested column of staging and the marts holds each value, as text.
WITH cells AS (
    SELECT 'stage_events' AS model, * FROM (
        SELECT session_id::VARCHAR AS session_id, user_pseudo_id, event_name, device_category
        FROM {stage_events}
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'fact_sessions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {fact_sessions})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'dim_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {dim_customers})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'dim_traffic', * FROM {dim_traffic} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT model, column_name, cell, count(*) AS occurrences FROM cells GROUP BY ALL
