-- The ten latest draws.
SELECT log_id, res_id, date_used, quantity_used, department
FROM usage_log
ORDER BY date_used DESC, log_id DESC LIMIT 10
