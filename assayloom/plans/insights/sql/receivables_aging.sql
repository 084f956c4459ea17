SELECT
    folded(i.status) AS status,
    CASE
        WHEN age IS NULL THEN 'undated'
        WHEN age <= 30 THEN 'up_to_30'
        WHEN age <= 60 THEN 'up_to_60'
        WHEN age <= 90 THEN 'up_to_90'
        ELSE 'over_90'
    END AS age_band,
    count(*) AS invoice_count,
    count(DISTINCT coalesce(patient_user_id, patient_id)) AS patient_count,
    round_even(coalesce(sum(as_money(total)), 0)::DOUBLE * 100, 0) / 100 AS open_total
FROM (SELECT *, DATE '2026-07-01' - as_time(created_at)::DATE AS age FROM last_invoices) i
WHERE folded(i.status) IN ('unpaid', 'partially_paid')
GROUP BY ALL
