WITH steps AS (
    SELECT
        order_id, lag(to_status) OVER history AS from_status, to_status,
        epoch_us(sent_at) - epoch_us(lag(sent_at) OVER history) AS micros
    FROM (SELECT DISTINCT *, folded(status) AS to_status FROM record_patches)
    WHERE entity = 'order' AND order_id IS NOT NULL AND to_status <> ''
    WINDOW history AS (PARTITION BY order_id ORDER BY patch_id)
)
SELECT
    from_status, to_status, count(*) AS step_count, count(DISTINCT order_id) AS order_count,
    sum(micros) / 1e6 / count(*) / 3600 AS avg_hours, max(micros) / 1e6 / 3600 AS max_hours
FROM steps WHERE from_status IS NOT NULL GROUP BY ALL
