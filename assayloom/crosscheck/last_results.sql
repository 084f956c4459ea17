-- Each result in its latest state.
SELECT * FROM lab_results
WHERE arrival_no IN (SELECT max(arrival_no) FROM lab_results WHERE result_id IS NOT NULL GROUP BY result_id)
