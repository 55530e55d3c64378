-- December's use per resource name.
SELECT name, sum(quantity_used)::DECIMAL(20, 2) AS total_used
FROM usage_log JOIN stock_resources USING (res_id)
WHERE date_trunc('month', date_used) = DATE '2025-12-01'
GROUP BY name
