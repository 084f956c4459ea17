SELECT DISTINCT result_id, patient_user_id, test_type_id, value, reason FROM judged_results WHERE reason IS NOT NULL
