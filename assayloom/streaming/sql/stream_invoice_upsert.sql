SELECT
    invoice_id::TEXT AS id, folded(status) AS status, coalesce(as_money(total), 0) AS total,
    as_time(created_at) AS created_at, as_time(updated_at) AS updated_at, run_no
FROM invoices
WHERE invoice_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY run_no DESC, arrival_no) = 1
