SELECT
    row_number() OVER (ORDER BY as_time(o.ordered_at) NULLS LAST, order_id NULLS LAST, arrival_no) AS position,
    arrival_no, as_time(o.ordered_at) AS ordered_at, order_id, status, patient_user_id, ordered_by_doctor_id,
    priority, notes
FROM lab_orders o
