-- Each resource's mean draw since 30 days before the snapshot.
SELECT r.res_id,
       count(u.log_id) AS usage_rows,
       coalesce(sum(u.quantity_used), 0)::DECIMAL(20, 2) AS total_used,
       coalesce(sum(u.quantity_used)::DOUBLE / count(u.log_id), 0) AS rate
FROM stock_resources r
LEFT JOIN usage_log u ON u.res_id = r.res_id AND u.date_used >= TIMESTAMP '2025-12-01'
GROUP BY r.res_id
