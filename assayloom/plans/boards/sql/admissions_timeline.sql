SELECT
    as_time(p.admission_date) AS admission_date,
    coalesce(patient_id, user_id) AS patient_key,
    current_status, first_name, last_name, gender,
    trunc((DATE '2026-07-01' - as_time(date_of_birth)::DATE) / 365.25)::INT AS age
FROM patients p
WHERE as_time(p.admission_date) IS NOT NULL
