-- Each result as it first arrived.
SELECT * FROM lab_results
WHERE arrival_no IN (SELECT min(arrival_no) FROM lab_results WHERE result_id IS NOT NULL GROUP BY result_id)
