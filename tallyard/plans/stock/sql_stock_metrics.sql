-- Days of stock, order size and the brief verdict on a need of 100.
WITH recent AS (
    SELECT res_id, count(*) AS draws, (sum(quantity_used) * 100)::HUGEINT AS used
    FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-01' GROUP BY res_id
)
SELECT res_id,
       CASE WHEN used > 0 THEN (stock_level * 100)::HUGEINT * draws // used END::BIGINT
           AS days_until_stockout,
       greatest(coalesce((37 * used + sign(used) * 50 * draws) // (100 * draws), 0),
                round(2 * threshold))::BIGINT AS suggested_quantity,
       CASE WHEN stock_level < 100 THEN 'INSUFFICIENT_STOCK: Only '
                || regexp_replace(rtrim(rtrim(stock_level::VARCHAR, '0'), '.'), '^(-?)0\.', '\1.')
            WHEN stock_level - 100 < threshold THEN 'WARNING: Stock will drop below threshold'
            ELSE 'SUFFICIENT_STOCK' END AS stock_validation
FROM stock_resources LEFT JOIN recent USING (res_id)
