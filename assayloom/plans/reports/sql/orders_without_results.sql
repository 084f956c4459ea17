SELECT order_id, patient_user_id AS patient_id FROM first_orders ANTI JOIN first_results USING (order_id)
