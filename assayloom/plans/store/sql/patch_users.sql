SELECT
    u.user_id, u.username,
    coalesce(p.role, u.role) AS role,
    coalesce(p.status, u.status) AS status,
    coalesce(p.role, u.role) IS DISTINCT FROM u.role OR coalesce(p.status, u.status) IS DISTINCT FROM u.status
        AS changed
FROM lab_users u
LEFT JOIN (
    SELECT user_id, arg_max(role, patch_id) AS role, arg_max(status, patch_id) AS status
    FROM record_patches WHERE entity = 'user' GROUP BY user_id
) p ON p.user_id = u.user_id
