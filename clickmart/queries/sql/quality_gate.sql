SELECT
    suite,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'WARN') AS warned,
    count(*) FILTER (status IN ('ERROR', 'FAIL')) AS failed,
    count(*) AS total,
    failed = 0 AS ok
FROM (
    SELECT 'schema_test_suite' AS suite, status FROM {schema_test_suite}
    UNION ALL SELECT 'quality_report', status FROM {check_results}
)
GROUP BY suite
