-- Each order as it first arrived.
SELECT * FROM lab_orders
WHERE arrival_no IN (SELECT min(arrival_no) FROM lab_orders WHERE order_id IS NOT NULL GROUP BY order_id)
