WITH doctors AS (
    SELECT doctor_id, count(DISTINCT order_id) AS orders, count(DISTINCT result_id) AS reviews
    FROM (
        SELECT ordered_by_doctor_id AS doctor_id, order_id FROM lab_orders
        UNION ALL BY NAME
        SELECT doctor_reviewed_by AS doctor_id, result_id FROM lab_results
    )
    GROUP BY ALL
),
nurses AS (SELECT performed_by, count(DISTINCT result_id) AS results FROM lab_results GROUP BY ALL),
tests AS (
    SELECT name, count(DISTINCT result_id) AS results, avg(if(lower(flag) = 'critical', 1, 0)) AS critical_share
    FROM lab_results LEFT JOIN test_types USING (test_type_id)
    GROUP BY ALL
),
by_label AS (
    SELECT 'orders_by_month' AS chart, strftime(as_time(ordered_at), '%Y-%m') AS label, order_id AS id FROM lab_orders
    UNION ALL
    SELECT
        'invoice_status_split',
        list_reduce(
            regexp_extract_all(status, '\p{L}+|\P{L}+'), lambda done, run: done || upper(run[1]) || lower(run[2:]), ''
        ),
        invoice_id
    FROM invoices
),
points (chart, position, label, value) AS (
    SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY label NULLS LAST), label, count(DISTINCT id)
    FROM by_label GROUP BY chart, label
    UNION ALL
    SELECT 'publish_status_split', 1, 'Published', count(*) FILTER (is_published) FROM timed_results HAVING count(*) > 0
    UNION ALL
    SELECT 'publish_status_split', 2, 'Not Published', count(*) FILTER (NOT is_published)
    FROM timed_results HAVING count(*) > 0
    UNION ALL
    SELECT
        'top_doctors_by_orders', row_number() OVER (ORDER BY orders DESC, reviews DESC, doctor_id NULLS LAST) AS place,
        display_name, orders
    FROM doctors LEFT JOIN named_users ON user_id = doctor_id AND username LIKE 'doc%'
    QUALIFY place <= 15
    UNION ALL
    SELECT
        'top_nurses_by_results', row_number() OVER (ORDER BY results DESC, performed_by NULLS LAST) AS place,
        display_name, results
    FROM nurses LEFT JOIN named_users ON user_id = performed_by AND username LIKE 'nurse%'
    QUALIFY place <= 15
    UNION ALL
    SELECT
        'critical_rate_by_test_type', row_number() OVER (ORDER BY results DESC, name NULLS LAST) AS place,
        name, round_even(critical_share * 100 * 100, 0) / 100
    FROM tests
    QUALIFY place <= 15
)
SELECT chart, position::INT AS position, label, value::DOUBLE AS value FROM points
