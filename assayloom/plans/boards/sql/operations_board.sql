WITH entries (panel, label, sublabel, amount) AS (
    SELECT 'orders_by_status', folded(status), NULL, 1 FROM lab_orders
    UNION ALL SELECT 'priority_mix', folded(status), folded(priority), 1 FROM lab_orders
    UNION ALL SELECT 'flag_distribution', folded(flag), NULL, 1 FROM lab_results
    UNION ALL SELECT 'paid_unpaid', folded(status), NULL, 1 FROM invoices
    UNION ALL
    SELECT 'staff_productivity', coalesce(performed_by_name, display_name, 'Unknown'), NULL, 1
    FROM lab_results LEFT JOIN named_users ON user_id = performed_by
    UNION ALL
    SELECT 'daily_revenue', strftime(as_time(created_at), '%Y-%m-%d'), NULL, coalesce(as_money(total), 0)
    FROM invoices WHERE as_time(created_at) IS NOT NULL
)
SELECT panel, label, sublabel, sum(amount)::DOUBLE AS value FROM entries GROUP BY ALL
