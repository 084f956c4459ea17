WITH compared AS (
    SELECT
        coalesce(c.result_id, a.result_id) AS result_id,
        CASE WHEN a.result_id IS NULL THEN 'current_only' WHEN c.result_id IS NULL THEN 'archived_only' END AS side,
        concat_ws(
            ',',
            CASE WHEN c.order_id IS DISTINCT FROM a.order_id THEN 'order_id' END,
            CASE WHEN c.test_name IS DISTINCT FROM a.test_name THEN 'test_name' END,
            CASE WHEN as_measurement(c.value) IS DISTINCT FROM a.value THEN 'value' END,
            CASE WHEN c.unit IS DISTINCT FROM a.unit THEN 'unit' END,
            CASE WHEN c.flag IS DISTINCT FROM a.flag THEN 'flag' END,
            CASE WHEN as_time(c.performed_at) IS DISTINCT FROM a.performed_at THEN 'performed_at' END
        ) AS differences
    FROM last_results c FULL JOIN archived_results a ON a.result_id = c.result_id
)
SELECT
    result_id,
    coalesce(side, if(differences = '', 'same', 'changed')) AS verdict,
    CASE WHEN verdict = 'changed' THEN differences END AS changed_columns
FROM compared
