-- Classes by the share of consumption cost that lies ahead of each resource.
WITH drawn AS (
    SELECT res_id, sum(quantity_used) AS drawn FROM usage_log WHERE quantity_used > 0 GROUP BY res_id
), valued AS (
    SELECT res_id, coalesce(drawn * greatest(unit_price, 0), 0)::DECIMAL(38, 4) AS used_value
    FROM stock_resources LEFT JOIN drawn USING (res_id)
), ranked AS (
    SELECT *, row_number() OVER dearest AS position,
           (sum(used_value) OVER dearest)::DECIMAL(38, 4) AS cumulative_value,
           sum(used_value) OVER () AS overall
    FROM valued
    WINDOW dearest AS (ORDER BY used_value DESC, res_id)
)
SELECT * EXCLUDE (overall),
       CASE WHEN used_value = 0 THEN 'C'
            WHEN cumulative_value - used_value < 0.80 * overall THEN 'A'
            WHEN cumulative_value - used_value < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
