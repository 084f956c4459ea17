WITH copies AS (
    SELECT unnest([
        ('test_name', r.test_name IS NULL, trimmed(r.test_name) = trimmed(t.name)),
        ('unit', r.unit IS NULL, r.unit = t.unit),
        ('patient_user_id', r.patient_user_id IS NULL, r.patient_user_id = o.patient_user_id),
        ('ordered_at', as_time(r.ordered_at) IS NULL, as_time(r.ordered_at) = as_time(o.ordered_at)),
        ('order_status', r.order_status IS NULL, folded(r.order_status) = folded(o.status)),
        ('performed_by_name', r.performed_by_name IS NULL, trimmed(r.performed_by_name) = n.display_name),
        ('reviewed_by_name', r.reviewed_by_name IS NULL, trimmed(r.reviewed_by_name) = v.display_name),
        ('doctor_name', r.doctor_name IS NULL, trimmed(r.doctor_name) = d.display_name)
    ]) AS detail
    FROM lab_results r
    LEFT JOIN test_types t ON t.test_type_id = r.test_type_id
    LEFT JOIN first_orders o ON o.order_id = r.order_id
    LEFT JOIN named_users n ON n.user_id = r.performed_by
    LEFT JOIN named_users v ON v.user_id = r.doctor_reviewed_by
    LEFT JOIN named_users d ON d.user_id = o.ordered_by_doctor_id
)
SELECT
    detail[1] AS column_name,
    count(*) AS row_count,
    count(*) FILTER (detail[2]) AS missing_count,
    count(*) FILTER (detail[3]) AS confirmed_count,
    count(*) FILTER (NOT detail[3]) AS stale_count
FROM copies GROUP BY ALL
