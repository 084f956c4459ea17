WITH entries (panel, label, sublabel) AS (
    SELECT 'orders_by_status', folded(status), NULL FROM first_orders
    UNION ALL SELECT 'priority_mix', folded(status), folded(priority) FROM first_orders
    UNION ALL
    SELECT 'daily_orders', strftime(as_time(ordered_at), '%Y-%m-%d'), NULL
    FROM first_orders WHERE as_time(ordered_at) IS NOT NULL
)
SELECT panel, label, sublabel, count(*) AS row_count FROM entries GROUP BY ALL
UNION ALL SELECT 'cleanup', 'rows_before', NULL, count(*) FROM lab_orders
UNION ALL SELECT 'cleanup', 'rows_after', NULL, count(*) FROM first_orders
