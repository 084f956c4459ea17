SELECT
    arrival_no, order_id, patient_user_id, ordered_by_doctor_id,
    as_time(o.ordered_at) AS ordered_at,
    folded(priority) AS priority,
    folded(status) AS status,
    trimmed(notes) AS notes,
    strftime(as_time(o.ordered_at), '%Y-%m') AS order_month
FROM lab_orders o
