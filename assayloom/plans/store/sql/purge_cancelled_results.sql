SELECT arrival_no, result_id, order_id, value, publish_status
FROM lab_results r
WHERE NOT EXISTS (
    SELECT 1 FROM last_orders o
    WHERE o.order_id = r.order_id AND folded(o.status) = 'cancelled' AND folded(r.publish_status) = 'draft'
)
