WITH requested AS (SELECT order_id, unnest(test_type_ids) AS test_type_id FROM order_requests),
performed AS (SELECT order_id, test_type_id FROM lab_results),
findings AS (
    SELECT *, 'missing' AS finding FROM (FROM requested EXCEPT FROM performed)
    UNION ALL SELECT *, 'unrequested' FROM (FROM performed EXCEPT FROM requested)
)
SELECT * FROM findings WHERE test_type_id IS NOT NULL AND order_id IN (SELECT order_id FROM order_requests)
