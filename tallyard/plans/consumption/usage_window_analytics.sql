-- Running total, three-row mean and daily rank of the last week's draws.
SELECT log_id, res_id, date_used, quantity_used,
       (sum(quantity_used) OVER up_to_now)::DECIMAL(20, 2) AS running_total,
       (sum(quantity_used) OVER last_three)::DOUBLE / count(*) OVER last_three AS moving_avg,
       rank() OVER same_day AS daily_rank
FROM usage_log
WHERE date_used >= TIMESTAMP '2025-12-24'
WINDOW up_to_now AS (PARTITION BY res_id ORDER BY date_used),
       last_three AS (PARTITION BY res_id ORDER BY date_used, log_id ROWS 2 PRECEDING),
       same_day AS (PARTITION BY date_used::DATE ORDER BY quantity_used DESC)
ORDER BY res_id, date_used, log_id
