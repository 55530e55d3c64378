-- Resources under 120% of their threshold, most depleted first.
SELECT res_id, name, stock_level, threshold,
       if(stock_level < threshold, 'NEEDS REORDER', 'OK') AS status,
       (stock_level * 100)::BIGINT / nullif((threshold * 100)::BIGINT, 0) AS stock_ratio
FROM stock_resources
WHERE stock_level < 1.2 * threshold
ORDER BY stock_ratio NULLS LAST, res_id
