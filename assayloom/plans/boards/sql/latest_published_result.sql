SELECT order_id, result_id, arrival_no, as_time(published_at) AS published_at, test_name, value, folded(flag) AS flag
FROM latest_published
