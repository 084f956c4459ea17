SELECT
    arrival_no, result_id, order_id, patient_user_id,
    trimmed(test_name) AS test_name,
    coalesce(trimmed(doctor_name), 'Unknown') AS doctor_name,
    number AS value_num, reason, turnaround_minutes
FROM judged_results
WHERE reason IS NOT NULL
