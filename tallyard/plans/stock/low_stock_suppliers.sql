-- Supplied resources below their threshold, most depleted first.
SELECT res_id, r.name, stock_level, threshold, s.name AS supplier_name, contact AS supplier_contact,
       (stock_level * 100)::BIGINT / nullif((threshold * 100)::BIGINT, 0) AS stock_ratio
FROM stock_resources r JOIN suppliers s USING (supplier_id)
WHERE stock_level < threshold
ORDER BY stock_ratio NULLS LAST, res_id
