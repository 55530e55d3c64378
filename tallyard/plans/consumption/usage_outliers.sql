-- Draws more than three interquartile ranges above their resource's upper quartile.
WITH sorted AS (
    SELECT res_id, list(quantity_used ORDER BY quantity_used) AS sizes, count(*) AS n
    FROM usage_log WHERE quantity_used > 0 GROUP BY res_id HAVING n >= 20
), quartiles AS (
    SELECT res_id, sizes[(n + 3) // 4] AS q1, sizes[(3 * n + 3) // 4] AS q3 FROM sorted
)
SELECT log_id, res_id, date_used, quantity_used, q1, q3
FROM usage_log JOIN quartiles USING (res_id)
WHERE quantity_used > q3 + 3 * (q3 - q1)
