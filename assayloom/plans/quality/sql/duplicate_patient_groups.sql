WITH RECURSIVE profiles AS (
    SELECT
        coalesce(patient_id, user_id) AS patient_key, folded(email) AS mail,
        folded(first_name) AS given, folded(last_name) AS family, as_time(date_of_birth)::DATE AS born
    FROM patients WHERE patient_key IS NOT NULL
),
links (one, other) AS (
    SELECT patient_key, min(patient_key) OVER (PARTITION BY mail) FROM profiles WHERE mail LIKE '%@%'
    UNION
    SELECT patient_key, min(patient_key) OVER (PARTITION BY given, family, born)
    FROM profiles WHERE given <> '' AND family <> '' AND born IS NOT NULL
),
reached (patient_key, origin) AS (
    SELECT patient_key, patient_key FROM profiles
    UNION
    SELECT other, origin
    FROM reached JOIN (SELECT one, other FROM links UNION SELECT other, one FROM links) ON one = patient_key
    WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_key) AS group_size
FROM (SELECT patient_key, min(origin) AS group_key FROM reached GROUP BY patient_key)
