SELECT
    order_id,
    arg_max(folded(p.status), patch_id) AS status,
    max(patch_id) AS last_patch_id,
    arg_max(sent_at, patch_id) AS status_sent_at,
    min(sent_at) AS first_sent_at,
    min(sent_at) FILTER (folded(p.status) = 'published') AS first_published_at
FROM record_patches p
WHERE entity = 'order' AND order_id IS NOT NULL AND p.status IS NOT NULL
GROUP BY order_id
