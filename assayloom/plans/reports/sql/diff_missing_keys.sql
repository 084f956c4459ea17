SELECT 'current_only' AS side, test_name FROM lab_results ANTI JOIN archived_results USING (test_name)
UNION
SELECT 'archived_only', test_name FROM archived_results ANTI JOIN lab_results USING (test_name)
