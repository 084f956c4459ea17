SELECT
    payload_id, position,
    coalesce(as_id(t.id), as_id(t.order_id)) AS order_id,
    as_id(t.patient_id) AS patient_id,
    as_id(t.doctor_id) AS doctor_id,
    folded(t.priority) AS priority,
    folded(t.status) AS status,
    as_time(t.created_at) AS created_at
FROM (
    SELECT
        payload_id, position, fields['id'] AS id, fields['order_id'] AS order_id,
        fields['patient_id'] AS patient_id, fields['doctor_id'] AS doctor_id, fields['priority'] AS priority,
        fields['status'] AS status, fields['created_at'] AS created_at
    FROM record_fields WHERE dataset = 'orders'
) t
