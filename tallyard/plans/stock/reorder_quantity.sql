-- 37 mean draws or twice the threshold, whichever is more, in whole units.
WITH recent AS (
    SELECT res_id, count(*) AS draws, (sum(quantity_used) * 100)::HUGEINT AS used
    FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-01' GROUP BY res_id
)
SELECT res_id, name, threshold,
       greatest(coalesce((37 * used + sign(used) * 50 * draws) // (100 * draws), 0),
                round(2 * threshold))::BIGINT AS suggested_quantity
FROM stock_resources LEFT JOIN recent USING (res_id)
