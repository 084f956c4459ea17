SELECT order_id, o.patient_user_id AS patient_id, result_id, test_name
FROM first_orders o LEFT JOIN first_results USING (order_id)
