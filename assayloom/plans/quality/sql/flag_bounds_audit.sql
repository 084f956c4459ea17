SELECT *, result_count / sum(result_count) OVER (PARTITION BY test_type_id) AS share_of_test
FROM (
    SELECT
        test_type_id, folded(flag) AS entered_flag,
        CASE
            WHEN v < as_number(critical_min) OR v > as_number(critical_max) THEN 'critical'
            WHEN v < as_number(normal_min) OR v > as_number(normal_max) THEN 'abnormal'
            ELSE 'normal'
        END AS bounds_flag,
        count(*) AS result_count
    FROM (SELECT test_type_id, flag, as_number(value) AS v FROM last_results)
    JOIN test_types USING (test_type_id)
    WHERE v IS NOT NULL
    GROUP BY ALL
)
