SELECT
    coalesce(i.patient_user_id, i.patient_id) AS patient_key,
    p.display_name AS patient_name,
    count(DISTINCT i.invoice_id) AS invoice_count,
    round_even(coalesce(sum(as_money(i.total)), 0)::DOUBLE * 100, 0) / 100 AS total_billed,
    round_even(avg((epoch_us(as_time(i.paid_at)) - epoch_us(as_time(i.created_at))) / 1e6 / 86400) * 100, 0) / 100
        AS avg_days_to_pay,
    count(*) FILTER (lower(i.status) = 'paid') AS paid_invoices
FROM invoices i
LEFT JOIN named_users p ON p.user_id = coalesce(i.patient_user_id, i.patient_id) AND p.username LIKE 'patient%'
GROUP BY ALL
