SELECT *, (epoch_us(performed_at) - epoch_us(ordered_at)) / 1e6 / 60 AS turnaround_minutes
FROM (
    SELECT DISTINCT order_id, result_id, as_time(o.ordered_at) AS ordered_at, as_time(r.performed_at) AS performed_at
    FROM lab_orders o JOIN lab_results r USING (order_id)
    WHERE folded(o.priority) = 'urgent'
)
WHERE result_id IS NOT NULL AND ordered_at IS NOT NULL AND performed_at IS NOT NULL
