WITH entries (panel, label) AS (
    SELECT 'by_status', status FROM lab_orders
    UNION ALL SELECT 'by_priority', priority FROM lab_orders
    UNION ALL SELECT 'by_doctor', ordered_by_doctor_id::TEXT FROM lab_orders
),
binned AS (
    SELECT low, span, if(span = 0, 0, least(10 * (x - low) // span, 9)) AS bin
    FROM (
        SELECT patient_user_id::HUGEINT AS x, min(x) OVER () AS low, max(x) OVER () - low AS span
        FROM lab_orders WHERE patient_user_id IS NOT NULL
    )
)
SELECT panel, label, count(*) AS row_count, NULL::DOUBLE AS bin_low, NULL::DOUBLE AS bin_high
FROM entries WHERE label IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'patient_id_histogram', bin::TEXT, count(*), low + bin * span / 10, low + (bin + 1) * span / 10
FROM binned GROUP BY ALL
