SELECT
    r.arrival_no, r.result_id, r.order_id,
    t.name AS test_name, t.unit, t.result_type,
    n.display_name AS nurse_name, n.username AS nurse_username,
    v.display_name AS reviewing_doctor_name, v.username AS reviewing_doctor_username,
    o.patient_user_id, o.ordered_by_doctor_id,
    d.display_name AS ordering_doctor_name, p.display_name AS patient_name,
    as_time(o.ordered_at) AS ordered_at, o.priority, o.status
FROM lab_results r
LEFT JOIN test_types t ON t.test_type_id = r.test_type_id
LEFT JOIN named_users n ON n.user_id = r.performed_by AND n.username LIKE 'nurse%'
LEFT JOIN named_users v ON v.user_id = r.doctor_reviewed_by AND v.username LIKE 'doc%'
LEFT JOIN first_orders o ON o.order_id = r.order_id
LEFT JOIN named_users d ON d.user_id = o.ordered_by_doctor_id AND d.username LIKE 'doc%'
LEFT JOIN named_users p ON p.user_id = o.patient_user_id AND p.username LIKE 'patient%'
