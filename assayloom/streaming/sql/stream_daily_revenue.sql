SELECT
    as_time(created_at)::DATE AS day,
    count(*) AS invoice_count,
    round(coalesce(sum(as_money(total)), 0), 2)::DOUBLE AS billed,
    round(coalesce(sum(as_money(total)) FILTER (folded(status) = 'paid'), 0), 2)::DOUBLE AS paid
FROM last_invoices
WHERE day IS NOT NULL
GROUP BY ALL
