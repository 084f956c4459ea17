WITH counts (report, test_name, cnt) AS (
    SELECT 'with_flag', test_name, count(*) FROM first_results WHERE flag = 'normal' GROUP BY test_name
    UNION ALL
    SELECT 'at_least', test_name, count(*) FROM first_results GROUP BY test_name HAVING count(*) >= 2
)
SELECT
    report, row_number() OVER (PARTITION BY report ORDER BY cnt DESC, test_name NULLS LAST)::INT AS position,
    test_name, cnt
FROM counts
