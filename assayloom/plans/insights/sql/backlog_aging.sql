WITH updated AS (
    SELECT
        coalesce(p.status, o.status) AS entered_status, o.priority AS entered_priority, as_time(o.ordered_at) AS since
    FROM last_orders o
    LEFT JOIN (
        SELECT order_id, arg_max(status, patch_id) AS status FROM record_patches WHERE entity = 'order' GROUP BY ALL
    ) p USING (order_id)
)
SELECT
    folded(entered_status) AS status,
    folded(entered_priority) AS priority,
    CASE
        WHEN since IS NULL THEN 'undated'
        WHEN since > DATE '2026-07-01' - 1 THEN 'under_1_day'
        WHEN since > DATE '2026-07-01' - 7 THEN 'under_7_days'
        WHEN since > DATE '2026-07-01' - 30 THEN 'under_30_days'
        ELSE 'older'
    END AS age_band,
    count(*) AS order_count,
    min(since) AS oldest_ordered_at
FROM updated
WHERE coalesce(folded(entered_status), '') NOT IN ('published', 'cancelled')
GROUP BY ALL
