SELECT
    arrival_no, invoice_id, order_id,
    coalesce(patient_user_id, patient_id) AS patient_key,
    coalesce(as_number(total), 0) AS total,
    folded(status) AS status,
    as_time(i.created_at) AS created_at,
    as_time(i.paid_at) AS paid_at,
    (epoch_us(as_time(i.paid_at)) - epoch_us(as_time(i.created_at))) / 1e6 / 86400 AS days_to_pay
FROM invoices i
