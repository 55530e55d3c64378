-- Each resource's stock band and supplier.
SELECT res_id, r.name, category, stock_level, threshold,
       CASE WHEN stock_level >= greatest(threshold, 1.5 * threshold) THEN 'OK'
            WHEN stock_level >= threshold THEN 'LOW'
            ELSE 'BELOW THRESHOLD' END AS stock_status,
       (SELECT name FROM suppliers WHERE supplier_id = r.supplier_id) AS supplier_name
FROM stock_resources r
ORDER BY res_id
