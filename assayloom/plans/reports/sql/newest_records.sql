WITH candidates (source, id, status, date_text) AS (
    SELECT 'patients', patient_id, current_status, admission_date FROM patients
    UNION ALL SELECT 'lab_orders', order_id, status, ordered_at FROM lab_orders
)
SELECT
    source,
    row_number() OVER (PARTITION BY source ORDER BY id DESC, status NULLS LAST, date_text NULLS LAST)::INT AS position,
    id, status, date_text
FROM candidates
WHERE id IS NOT NULL
QUALIFY position <= 20
