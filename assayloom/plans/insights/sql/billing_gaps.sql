WITH bills AS (SELECT * FROM last_invoices WHERE order_id IS NOT NULL AND folded(status) IS DISTINCT FROM 'void'),
per_order AS (
    SELECT
        order_id, count(o.arrival_no) > 0 AS is_listed, any_value(folded(o.status)) AS order_status,
        count(invoice_id) AS invoice_count, coalesce(sum(as_money(total)), 0)::DOUBLE AS amount
    FROM last_orders o FULL JOIN bills USING (order_id)
    GROUP BY order_id
)
SELECT
    order_id,
    CASE
        WHEN NOT is_listed THEN 'unknown_order'
        WHEN order_status = 'cancelled' AND invoice_count > 0 THEN 'billed_though_cancelled'
        WHEN invoice_count > 1 THEN 'billed_repeatedly'
        WHEN order_status = 'published' AND invoice_count = 0 THEN 'unbilled'
    END AS finding,
    order_status, invoice_count, round_even(amount * 100, 0) / 100 AS total_billed
FROM per_order
WHERE finding IS NOT NULL
