WITH spans AS (
    FROM (
        SELECT coalesce(patient_id, user_id) AS patient, as_time(admission_date)::DATE AS came,
            coalesce(as_time(discharge_date)::DATE, DATE '99999-01-01') AS went
        FROM patients
    ) WHERE patient IS NOT NULL AND came <= went
), beginnings AS (
    SELECT DISTINCT patient, came FROM spans a
    WHERE NOT EXISTS (FROM spans b WHERE b.patient = a.patient AND b.came < a.came AND b.went >= a.came)
), stays AS (
    SELECT b.came, max(s.went) AS went
    FROM spans s ASOF JOIN beginnings b ON s.patient = b.patient AND s.came >= b.came GROUP BY b.patient, b.came
), days AS (
    SELECT unnest(generate_series(min(came), DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day FROM stays
)
SELECT day, count(*) FILTER (came = day) AS admissions, count(*) FILTER (went = day) AS discharges,
    count(*) FILTER (went > day) AS census, avg(went - came) FILTER (went = day) AS avg_stay_days
FROM days JOIN stays ON came <= day GROUP BY day
