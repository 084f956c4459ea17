SELECT
    request_id, position, order_id, patient_user_id, test_type_id,
    coalesce(nullif(name, ''), test_type_id::TEXT) AS test_name,
    'draft' AS publish_status
FROM (
    SELECT *, unnest(test_type_ids) AS test_type_id, (generate_subscripts(test_type_ids, 1) - 1)::INT AS position
    FROM (SELECT DISTINCT * FROM order_requests)
)
LEFT JOIN test_types USING (test_type_id)
WHERE test_type_id IS NOT NULL
