SELECT
    coalesce(patient_id, user_id) AS patient_key, first_name, last_name, email,
    as_time(date_of_birth)::DATE AS date_of_birth,
    gender,
    upper(trimmed(current_status)) AS current_status,
    as_time(admission_date) AS admission_date,
    as_time(discharge_date) AS discharge_date,
    allergies
FROM patients
