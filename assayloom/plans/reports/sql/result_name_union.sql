SELECT 'union' AS variant, test_name
FROM (SELECT test_name FROM lab_results UNION SELECT test_name FROM archived_results)
UNION ALL SELECT 'union_all', test_name FROM lab_results
UNION ALL SELECT 'union_all', test_name FROM archived_results
