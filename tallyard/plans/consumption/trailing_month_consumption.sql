-- Resources ranked by their use since the end of the previous month.
WITH totals AS (
    SELECT res_id, count(*) AS draws, sum(quantity_used) AS total, max(quantity_used) AS peak_usage,
           (sum(quantity_used) * 100)::HUGEINT AS hundredths
    FROM usage_log WHERE date_used >= TIMESTAMP '2025-11-30' GROUP BY res_id
)
SELECT row_number() OVER (ORDER BY total DESC, res_id DESC) AS position, res_id, name, category,
       total::DECIMAL(20, 2) AS total_consumption,
       (((2 * hundredths + sign(hundredths) * draws) // (2 * draws))::BIGINT * 0.01)::DECIMAL(10, 2)
           AS avg_daily,
       peak_usage,
       CASE WHEN total > 1000 THEN 'RECOMMENDATION: High consumption - monitor stock closely' END
           AS recommendation
FROM stock_resources JOIN totals USING (res_id)
ORDER BY position
