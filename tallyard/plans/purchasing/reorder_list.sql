-- Orders of known resources, newest first.
SELECT order_id, name AS resource_name, order_date, quantity, status, expected_delivery
FROM reorders JOIN stock_resources USING (res_id)
ORDER BY order_date DESC, order_id DESC
