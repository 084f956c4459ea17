SELECT test_name, current_value, archived_value, c.row_count * a.row_count AS pair_count
FROM (SELECT test_name, as_measurement(value) AS current_value, count(*) AS row_count FROM lab_results GROUP BY ALL) c
JOIN (SELECT test_name, value AS archived_value, count(*) AS row_count FROM archived_results GROUP BY ALL) a
    USING (test_name)
WHERE current_value IS DISTINCT FROM archived_value
