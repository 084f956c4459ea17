SELECT
    performed_by, display_name AS staff_name,
    count(DISTINCT result_id) AS results_performed,
    round_even(avg(hours_to_publish) * 100, 0) / 100 AS avg_publish_hours,
    count(*) FILTER (lower(flag) = 'critical') AS critical_results,
    count(*) FILTER (lower(flag) IN ('abnormal', 'high')) AS abnormal_results
FROM timed_results
LEFT JOIN named_users ON user_id = performed_by AND username LIKE 'nurse%'
GROUP BY ALL
