-- All resources, numbered by stock minus threshold.
SELECT row_number() OVER (ORDER BY stock_level - threshold, res_id) AS position,
       res_id, name, stock_level, threshold, (stock_level - threshold)::DECIMAL(11, 2) AS headroom
FROM stock_resources
ORDER BY position
