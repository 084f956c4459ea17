SELECT
    r.arrival_no, r.result_id,
    coalesce(r.test_name, trimmed(t.name)) AS test_name,
    coalesce(r.unit, t.unit) AS unit,
    coalesce(r.patient_user_id, o.patient_user_id) AS patient_user_id,
    coalesce(as_time(r.ordered_at), as_time(o.ordered_at)) AS ordered_at,
    coalesce(r.order_status, folded(o.status)) AS order_status,
    coalesce(r.performed_by_name, n.display_name, 'Unknown') AS performed_by_name,
    coalesce(r.reviewed_by_name, v.display_name, 'Unknown') AS reviewed_by_name,
    coalesce(r.doctor_name, d.display_name, 'Unknown') AS doctor_name
FROM lab_results r
LEFT JOIN test_types t ON t.test_type_id = r.test_type_id
LEFT JOIN first_orders o ON o.order_id = r.order_id
LEFT JOIN named_users n ON n.user_id = r.performed_by
LEFT JOIN named_users v ON v.user_id = r.doctor_reviewed_by
LEFT JOIN named_users d ON d.user_id = o.ordered_by_doctor_id
