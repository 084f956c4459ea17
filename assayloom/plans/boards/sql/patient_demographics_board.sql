WITH entries (panel, label) AS (
    SELECT 'gender', gender FROM patients
    UNION ALL SELECT 'current_status', current_status FROM patients
    UNION ALL SELECT 'allergies', allergies FROM patients
),
ages AS (SELECT trunc((DATE '2026-07-01' - as_time(date_of_birth)::DATE) / 365.25)::INT AS x FROM patients),
binned AS (
    SELECT low, span, if(span = 0, 0, least(10 * (x - low) // span, 9)) AS bin
    FROM (SELECT x, min(x) OVER () AS low, max(x) OVER () - low AS span FROM ages WHERE x IS NOT NULL)
)
SELECT panel, label, count(*) AS row_count, NULL::DOUBLE AS bin_low, NULL::DOUBLE AS bin_high
FROM entries WHERE label IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'age', bin::TEXT, count(*), low + bin * span / 10, low + (bin + 1) * span / 10 FROM binned GROUP BY ALL
