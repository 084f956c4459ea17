SELECT
    o.arrival_no, o.order_id, o.patient_user_id, o.ordered_by_doctor_id,
    as_time(o.ordered_at) AS ordered_at,
    strftime(as_time(o.ordered_at), '%Y-%m') AS order_month,
    o.priority, o.status,
    d.display_name AS ordering_doctor_name, d.username AS ordering_doctor_username,
    p.display_name AS patient_name, p.username AS patient_username
FROM lab_orders o
LEFT JOIN named_users d ON d.user_id = o.ordered_by_doctor_id AND d.username LIKE 'doc%'
LEFT JOIN named_users p ON p.user_id = o.patient_user_id AND p.username LIKE 'patient%'
