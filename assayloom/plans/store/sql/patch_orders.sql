SELECT
    o.order_id, o.status AS listed_status,
    coalesce(arg_max(p.status, p.patch_id), o.status) AS status,
    count(DISTINCT p.patch_id) AS patch_count
FROM last_orders o
LEFT JOIN record_patches p ON p.order_id = o.order_id AND p.entity = 'order'
GROUP BY o.order_id, o.status
