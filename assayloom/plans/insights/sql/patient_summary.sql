WITH ordered AS (
    SELECT patient_user_id AS user_id, count(*) AS orders, max(as_time(ordered_at)) AS last_ordered_at
    FROM last_orders GROUP BY ALL
),
tested AS (
    SELECT patient_user_id AS user_id, count(*) AS results, count(*) FILTER (folded(flag) = 'critical') AS critical
    FROM last_results GROUP BY ALL
),
billed AS (
    SELECT coalesce(patient_user_id, patient_id) AS user_id, count(*) AS bills, sum(as_money(total))::DOUBLE AS amount
    FROM last_invoices GROUP BY ALL
),
attended AS (
    SELECT patient_user_id AS user_id, count(DISTINCT doctor_user_id) AS doctors
    FROM care_assignments WHERE active GROUP BY ALL
)
SELECT
    user_id AS patient_user_id, display_name AS patient_name,
    coalesce(orders, 0) AS order_count, last_ordered_at,
    coalesce(results, 0) AS result_count, coalesce(critical, 0) AS critical_results,
    coalesce(bills, 0) AS invoice_count, round_even(coalesce(amount, 0) * 100, 0) / 100 AS total_billed,
    coalesce(doctors, 0) AS active_doctors
FROM ordered
FULL JOIN tested USING (user_id)
FULL JOIN billed USING (user_id)
FULL JOIN attended USING (user_id)
LEFT JOIN named_users USING (user_id)
WHERE user_id IS NOT NULL
