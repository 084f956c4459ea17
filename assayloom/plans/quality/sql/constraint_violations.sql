WITH checks (table_name, row_id, findings) AS (
    SELECT 'lab_orders', arrival_no, [
        ('not_null', 'order_id', order_id IS NULL),
        ('not_null', 'patient_user_id', patient_user_id IS NULL),
        ('not_null', 'ordered_at', as_time(ordered_at) IS NULL),
        ('not_null', 'status', status IS NULL),
        ('primary_key', 'order_id', order_id IS NOT NULL AND arrival_no NOT IN (SELECT arrival_no FROM first_orders))
    ] FROM lab_orders
    UNION ALL
    SELECT 'lab_results', arrival_no, [
        ('not_null', 'result_id', result_id IS NULL),
        ('not_null', 'order_id', order_id IS NULL),
        ('not_null', 'test_name', test_name IS NULL),
        ('not_null', 'performed_at', as_time(performed_at) IS NULL),
        ('primary_key', 'result_id', result_id IS NOT NULL
            AND arrival_no NOT IN (SELECT arrival_no FROM first_results)),
        ('foreign_key', 'order_id', order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM first_orders))
    ] FROM lab_results
    UNION ALL
    SELECT 'students', id, [
        ('max_length', 'name', length(name) > 50),
        ('max_length', 'lastname', length(lastname) > 50),
        ('max_length', 'grade', length(grade) > 10),
        ('max_length', 'major', length(major) > 100)
    ] FROM students
)
SELECT table_name, row_id, finding[1] AS rule, finding[2] AS column_name
FROM (SELECT table_name, row_id, unnest(findings) AS finding FROM checks)
WHERE finding[3]
