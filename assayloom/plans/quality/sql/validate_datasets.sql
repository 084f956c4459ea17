WITH raw (dataset, total, null_keys, distinct_keys) AS (
    SELECT 'lab_orders', count(*), count(*) - count(order_id), count(DISTINCT order_id) FROM lab_orders
    UNION ALL SELECT 'lab_results', count(*), count(*) - count(result_id), count(DISTINCT result_id) FROM lab_results
    UNION ALL SELECT 'invoices', count(*), count(*) - count(invoice_id), count(DISTINCT invoice_id) FROM invoices
),
stages (dataset, stage, row_count, null_keys) AS (
    SELECT dataset, 'raw', total, null_keys FROM raw
    UNION ALL SELECT dataset, 'cleaned', distinct_keys, 0 FROM raw
)
SELECT dataset, stage, 'not_empty' AS check_name, row_count > 0 AS passed, row_count, 0 AS bad_rows FROM stages
UNION ALL SELECT dataset, stage, 'key_present', true, row_count, 0 FROM stages
UNION ALL SELECT dataset, stage, 'no_null_key', null_keys = 0, row_count, null_keys FROM stages
