WITH work AS (
    SELECT ordered_by_doctor_id AS doctor_id, order_id, patient_user_id FROM lab_orders
    UNION ALL BY NAME
    SELECT doctor_reviewed_by AS doctor_id, result_id, is_published, hours_to_review, hours_to_publish
    FROM timed_results
)
SELECT
    doctor_id, display_name AS doctor_name,
    count(DISTINCT order_id) AS orders_created,
    count(DISTINCT patient_user_id) AS unique_patients,
    count(DISTINCT result_id) AS results_reviewed,
    count(*) FILTER (is_published) AS published_results,
    round_even(avg(hours_to_review) * 100, 0) / 100 AS avg_review_hours,
    round_even(avg(hours_to_publish) * 100, 0) / 100 AS avg_publish_hours
FROM work
LEFT JOIN named_users ON user_id = doctor_id AND username LIKE 'doc%'
GROUP BY ALL
