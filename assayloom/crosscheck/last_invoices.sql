-- Each invoice in its latest state.
SELECT * FROM invoices
WHERE arrival_no IN (SELECT max(arrival_no) FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
