SELECT
    request_id,
    row_number() OVER (ORDER BY request_id) + (
        SELECT coalesce(max(order_id), 0)
        FROM (SELECT order_id FROM lab_orders UNION ALL SELECT order_id FROM order_requests)
    ) AS order_id,
    patient_user_id, NULL::BIGINT AS ordered_by_doctor_id, sent_at AS ordered_at, priority, 'draft' AS status, notes
FROM (SELECT DISTINCT * FROM order_requests WHERE order_id IS NULL AND patient_user_id IS NOT NULL)
