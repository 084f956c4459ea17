SELECT
    test_type_id,
    count(*) AS critical_count,
    count(doctor_reviewed_by) FILTER (hours_to_review <= 4) AS in_time_count,
    count(doctor_reviewed_by) FILTER (hours_to_review > 4) AS late_count,
    count(*) - count(doctor_reviewed_by) AS unreviewed_count,
    max(hours_to_review) FILTER (doctor_reviewed_by IS NOT NULL) AS max_review_hours,
    min(as_time(performed_at)) FILTER (doctor_reviewed_by IS NULL) AS oldest_unreviewed_at
FROM judged_results
WHERE reason IS NOT NULL AND arrival_no IN (SELECT arrival_no FROM last_results)
GROUP BY test_type_id
