WITH typed AS (
    SELECT
        result_id, order_id, test_name, as_measurement(value) AS value, unit, flag,
        as_time(performed_at) AS performed_at
    FROM last_results
),
moved AS (
    SELECT * FROM typed WHERE performed_at < DATE '2025-07-01' AND order_id IS NOT NULL AND test_name IS NOT NULL
)
SELECT 'current' AS location, * FROM typed ANTI JOIN moved USING (result_id)
UNION ALL SELECT 'archive', * FROM moved
UNION ALL SELECT 'archive', * EXCLUDE (doctor_reviewed_by) FROM archived_results ANTI JOIN moved USING (result_id)
