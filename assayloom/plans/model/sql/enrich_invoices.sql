SELECT
    i.arrival_no, i.invoice_id,
    coalesce(i.patient_user_id, i.patient_id) AS patient_key,
    as_number(i.total) AS total,
    i.status,
    as_time(i.created_at) AS created_at,
    as_time(i.paid_at) AS paid_at,
    (epoch_us(as_time(i.paid_at)) - epoch_us(as_time(i.created_at))) / 1e6 / 86400 AS days_to_pay,
    p.display_name AS patient_name, p.username AS patient_username
FROM invoices i
LEFT JOIN named_users p ON p.user_id = coalesce(i.patient_user_id, i.patient_id) AND p.username LIKE 'patient%'
