-- Each order in its latest state.
SELECT * FROM lab_orders
WHERE arrival_no IN (SELECT max(arrival_no) FROM lab_orders WHERE order_id IS NOT NULL GROUP BY order_id)
