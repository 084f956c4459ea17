WITH entries (panel, label, sublabel) AS (
    SELECT 'critical_split', if(reason IS NULL, 'not_critical', 'critical'), NULL FROM judged_results
    UNION ALL SELECT 'staff_productivity', coalesce(trimmed(performed_by_name), 'Unknown'), NULL FROM lab_results
    UNION ALL SELECT 'orders_by_status', folded(status), NULL FROM lab_orders
    UNION ALL SELECT 'priority_mix', folded(status), folded(priority) FROM lab_orders
    UNION ALL SELECT 'paid_unpaid', folded(status), NULL FROM invoices
),
binned AS (
    SELECT low, span, if(span = 0, 0, least(floor(10 * (x - low) / span), 9))::INT AS bin
    FROM (
        SELECT turnaround_minutes AS x, min(x) OVER () AS low, max(x) OVER () - low AS span
        FROM judged_results WHERE reason IS NOT NULL AND turnaround_minutes IS NOT NULL
    )
)
SELECT panel, label, sublabel, count(*) AS row_count, NULL::DOUBLE AS bin_low, NULL::DOUBLE AS bin_high
FROM entries GROUP BY ALL
UNION ALL
SELECT 'critical_turnaround', bin::TEXT, NULL, count(*), low + bin * span / 10, low + (bin + 1) * span / 10
FROM binned GROUP BY ALL
