SELECT
    arrival_no, result_id,
    as_time(performed_at) AS performed_at,
    as_time(doctor_reviewed_at) AS doctor_reviewed_at,
    as_time(published_at) AS published_at,
    number AS numeric_value,
    folded(flag) AS flag,
    hours_to_review, hours_to_publish, is_published
FROM timed_results
