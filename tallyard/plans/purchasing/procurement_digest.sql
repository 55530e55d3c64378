-- Open orders per supplier and status.
SELECT s.supplier_id, status, contact AS supplier_contact,
       count(*) AS open_orders,
       count(*) FILTER (expected_delivery < TIMESTAMP '2025-12-31') AS overdue,
       count(*) - count(expected_delivery) AS undated,
       min(order_date) AS oldest_order_date,
       sum(quantity::DECIMAL(20, 2) * coalesce(unit_price, 0))::DECIMAL(38, 4) AS open_value
FROM reorders
LEFT JOIN stock_resources r USING (res_id)
LEFT JOIN suppliers s ON s.supplier_id = r.supplier_id
WHERE status IN ('Pending', 'Approved', 'Ordered')
GROUP BY ALL
