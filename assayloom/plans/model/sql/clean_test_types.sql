SELECT
    test_type_id, trimmed(name) AS name, unit, result_type,
    as_number(normal_min) AS normal_min,
    as_number(normal_max) AS normal_max,
    as_number(critical_min) AS critical_min,
    as_number(critical_max) AS critical_max
FROM test_types
