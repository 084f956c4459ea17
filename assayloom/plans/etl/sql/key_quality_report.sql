SELECT
    dataset, run_no, key_field,
    count(position) AS rows_before,
    count(position) - count(id) AS null_keys,
    count(id) - count(DISTINCT id) AS duplicate_keys,
    count(DISTINCT id) AS rows_after
FROM (SELECT DISTINCT dataset, run_no FROM api_payloads WHERE dataset IN ('orders', 'invoices', 'results'))
LEFT JOIN keyed_records USING (dataset, run_no)
GROUP BY ALL
