WITH times (table_name, column_name, text) AS (
    SELECT 'lab_orders', 'ordered_at', ordered_at FROM lab_orders
    UNION ALL
    SELECT 'lab_results', field, text FROM lab_results
    UNPIVOT INCLUDE NULLS (text FOR field IN (performed_at, doctor_reviewed_at, published_at, ordered_at))
    UNION ALL
    SELECT 'invoices', field, text FROM invoices
    UNPIVOT INCLUDE NULLS (text FOR field IN (created_at, updated_at, paid_at))
    UNION ALL
    SELECT 'patients', field, text FROM patients
    UNPIVOT INCLUDE NULLS (text FOR field IN (date_of_birth, admission_date, discharge_date))
),
numbers (table_name, column_name, text) AS (
    SELECT 'lab_results', 'value', value FROM lab_results
    UNION ALL SELECT 'invoices', 'total', total FROM invoices
    UNION ALL
    SELECT 'test_types', field, text FROM test_types
    UNPIVOT INCLUDE NULLS (text FOR field IN (normal_min, normal_max, critical_min, critical_max))
),
judged AS (
    SELECT *, trimmed(text) = '' AS blank, as_time(text) IS NOT NULL AS readable FROM times
    UNION ALL SELECT *, trimmed(text) = '', as_number(text) IS NOT NULL FROM numbers
)
SELECT
    table_name, column_name,
    count(*) - count(text) AS null_count,
    count(*) FILTER (blank) AS blank_count,
    count(*) FILTER (readable) AS readable_count,
    count(*) FILTER (NOT blank AND NOT readable) AS unreadable_count,
    min(text) FILTER (NOT blank AND NOT readable) AS example
FROM judged GROUP BY ALL
