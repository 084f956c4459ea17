SELECT * FROM (SELECT count(DISTINCT order_id) AS total_orders FROM lab_orders)
POSITIONAL JOIN (
    SELECT
        count(DISTINCT result_id) AS total_results,
        count(DISTINCT result_id) FILTER (is_published) AS published_results,
        if(count(*) = 0, 0, round_even(avg(is_published::INT) * 100 * 100, 0) / 100) AS publish_rate_pct,
        if(count(*) = 0, 0, round_even(avg(hours_to_review) * 100, 0) / 100) AS avg_hours_to_review,
        if(count(*) = 0, 0, round_even(avg(hours_to_publish) * 100, 0) / 100) AS avg_hours_to_publish
    FROM timed_results
)
POSITIONAL JOIN (
    SELECT
        count(DISTINCT invoice_id) AS invoice_count,
        round_even(coalesce(sum(as_money(total)), 0)::DOUBLE * 100, 0) / 100 AS total_billed,
        if(count(*) = 0, 0, round_even(sum(as_money(total))::DOUBLE / count(as_money(total)) * 100, 0) / 100)
            AS avg_invoice_amount,
        if(count(*) = 0, 0, round_even(avg(if(lower(status) = 'paid', 1, 0)) * 100 * 100, 0) / 100)
            AS paid_invoice_rate_pct
    FROM invoices
)
