WITH judged_orders AS (
    SELECT
        order_id,
        CASE
            WHEN order_id IS NULL THEN 'null_key'
            WHEN arrival_no > min(arrival_no) OVER (PARTITION BY order_id) THEN 'duplicate_key'
            WHEN patient_user_id IS NULL OR status IS NULL THEN 'null_required'
            ELSE 'loaded'
        END AS outcome
    FROM lab_orders
),
outcomes (table_name, outcome, value) AS (
    SELECT 'orders', outcome, NULL FROM judged_orders
    UNION ALL
    SELECT
        'results',
        CASE
            WHEN result_id IS NULL THEN 'null_key'
            WHEN arrival_no > min(arrival_no) OVER (PARTITION BY result_id) THEN 'duplicate_key'
            WHEN order_id IS NULL OR test_name IS NULL THEN 'null_required'
            WHEN order_id NOT IN (SELECT order_id FROM judged_orders WHERE outcome = 'loaded') THEN 'no_parent'
            ELSE 'loaded'
        END,
        as_measurement(value)
    FROM lab_results
    UNION ALL SELECT 'archived_results', 'loaded', value FROM archived_results
)
SELECT table_name, outcome, count(*) AS row_count, sum(value) FILTER (outcome = 'loaded') AS value_sum
FROM outcomes GROUP BY ALL
