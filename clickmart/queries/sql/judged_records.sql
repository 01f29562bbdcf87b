-- Every CSV record with its fields `f`, and the reason if it is bad.
WITH split AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){13}') AS has_shape,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM extract_lines
    WHERE line_no <> 1
)
SELECT file_name, line_no, line_text, f, CASE
    WHEN NOT has_shape THEN 'shape'
    WHEN NOT regexp_full_match(f[1], '[+-]?\d+')
        OR (f[1] IS NOT NULL AND try_cast(f[1] AS INTEGER) IS NULL) THEN 'event_date'
    WHEN NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d(\.\d{1,6})?( UTC)?')
        OR f[2] LIKE '0000%'
        OR (f[2] IS NOT NULL AND try_strptime(f[2][:19], '%Y-%m-%d %H:%M:%S') IS NULL)
        THEN 'event_time'
    WHEN length(f[3]) > 50 THEN 'event_name'
    WHEN length(f[4]) > 100 THEN 'user_pseudo_id'
    WHEN NOT regexp_full_match(f[5], '[+-]?\d+')
        OR (f[5] IS NOT NULL AND try_cast(f[5] AS BIGINT) IS NULL) THEN 'session_id'
    WHEN length(f[6]) > 50 THEN 'device_category'
    WHEN length(f[7]) > 50 THEN 'operating_system'
    WHEN length(f[8]) > 100 THEN 'country'
    WHEN length(f[9]) > 100 THEN 'city'
    WHEN length(f[10]) > 100 THEN 'traffic_source'
    WHEN length(f[11]) > 100 THEN 'traffic_medium'
    WHEN NOT regexp_full_match(f[12], '[+-]?(\d+\.?\d*|\.\d+)')
        OR (f[12] IS NOT NULL AND try_cast(f[12] AS DECIMAL(38, 2)) IS NULL)
        OR abs(try_cast(f[12] AS DECIMAL(38, 2))) >= 10000000000000000
        THEN 'purchase_revenue'
    WHEN NOT regexp_full_match(f[13], '[+-]?\d+')
        OR (f[13] IS NOT NULL AND try_cast(f[13] AS INTEGER) IS NULL) THEN 'total_item_quantity'
END AS reason
FROM split
