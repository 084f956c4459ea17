WITH chosen (lookup, order_id) AS (
    SELECT 'lowest', min(order_id) FROM lab_results
    UNION ALL SELECT 'highest', max(order_id) FROM lab_results
    UNION ALL (
        SELECT 'busiest', order_id FROM lab_results WHERE order_id IS NOT NULL
        GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1
    )
)
SELECT lookup, order_id, arrival_no, result_id, test_name, value, unit, flag, performed_at
FROM chosen JOIN lab_results USING (order_id)
