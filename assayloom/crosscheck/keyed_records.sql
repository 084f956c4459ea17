-- Each record with its batch's key field, and its own usable key in that field.
WITH usable_keys AS (
    SELECT dataset, run_no, payload_id, position, preference, key_field, trimmed(text) AS id
    FROM (
        SELECT *, fields[key_field] AS text
        FROM (
            SELECT
                *,
                unnest(['id', 'order_id', 'result_id', 'invoice_id', 'uuid', '_id']) AS key_field,
                unnest(range(6)) AS preference
            FROM record_fields
        )
    )
    WHERE trimmed(text) NOT IN ('', 'nan', 'None', 'null')
)
SELECT dataset, run_no, payload_id, position, fields, key_field, id
FROM record_fields
LEFT JOIN (SELECT dataset, run_no, arg_min(key_field, preference) AS key_field FROM usable_keys GROUP BY ALL)
    USING (dataset, run_no)
LEFT JOIN usable_keys USING (dataset, run_no, payload_id, position, key_field)
