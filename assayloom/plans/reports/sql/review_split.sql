SELECT
    if(doctor_reviewed_by IS NULL, 'unreviewed', 'reviewed') AS review_state,
    result_id, test_name, doctor_reviewed_by
FROM first_results
