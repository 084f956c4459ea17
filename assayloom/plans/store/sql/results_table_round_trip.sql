SELECT
    arrival_no, result_id, order_id, test_name, unit, value,
    as_time(performed_at) AS performed_at,
    not_nan(critical_min) AS critical_min,
    not_nan(critical_max) AS critical_max
FROM lab_results
