-- Resources under 80% of their threshold, smallest stock first.
SELECT res_id, name, stock_level, threshold
FROM stock_resources
WHERE stock_level < 0.8 * threshold
ORDER BY stock_level, res_id
