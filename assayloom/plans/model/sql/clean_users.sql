SELECT
    user_id, username, full_name, display_name,
    CASE
        WHEN username LIKE 'doc%' THEN 'doctor'
        WHEN username LIKE 'nurse%' THEN 'nurse'
        WHEN username LIKE 'patient%' THEN 'patient'
    END AS prefix_group,
    CASE WHEN upper(role) IN ('DOCTOR', 'NURSE', 'PATIENT') THEN lower(upper(role)) END AS role_group,
    as_time(created_at) AS created_at,
    as_time(updated_at) AS updated_at
FROM named_users
