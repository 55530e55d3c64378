-- Stock over the mean draw, in whole hundredths so that the division is exact.
WITH recent AS (
    SELECT res_id, count(*) AS draws, (sum(quantity_used) * 100)::HUGEINT AS used
    FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-01' GROUP BY res_id
)
SELECT res_id, name, stock_level,
       CASE WHEN used > 0 THEN (stock_level * 100)::HUGEINT * draws // used END::BIGINT
           AS days_until_stockout
FROM stock_resources LEFT JOIN recent USING (res_id)
