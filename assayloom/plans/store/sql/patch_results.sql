SELECT
    r.result_id, r.order_id,
    coalesce(arg_max(p.value, p.patch_id), r.value) AS value,
    coalesce(arg_max(p.flag, p.patch_id), r.flag) AS flag,
    coalesce(arg_max(p.performed_by, p.patch_id), r.performed_by) AS performed_by,
    coalesce(arg_max(p.publish_status, p.patch_id), r.publish_status) AS publish_status,
    count(DISTINCT p.patch_id) AS patch_count
FROM first_results r
LEFT JOIN record_patches p ON p.result_id = r.result_id AND p.entity = 'result'
GROUP BY r.result_id, r.order_id, r.value, r.flag, r.performed_by, r.publish_status
