-- Draws at most two minutes after an alike one.
SELECT log_id, lag(log_id) OVER alike AS previous_log_id, res_id, date_used, quantity_used
FROM usage_log
WINDOW alike AS (
    PARTITION BY res_id, quantity_used, operator_id, equipment_used ORDER BY date_used, log_id
)
QUALIFY date_used <= lag(date_used) OVER alike + INTERVAL 120 SECOND
