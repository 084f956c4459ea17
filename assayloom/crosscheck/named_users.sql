-- Accounts with their full and display names.
SELECT *, coalesce(nullif(full_name, ''), username) AS display_name
FROM (
    SELECT *, trim(coalesce(trimmed(first_name), '') || ' ' || coalesce(trimmed(last_name), '')) AS full_name
    FROM lab_users
)
