-- Rows whose parent does not exist.
SELECT 'stock_resources' AS table_name, res_id AS row_id, 'supplier_id' AS column_name,
       supplier_id AS missing_id
FROM stock_resources ANTI JOIN suppliers USING (supplier_id) WHERE supplier_id IS NOT NULL
UNION ALL
SELECT 'usage_log', log_id, 'res_id', res_id FROM usage_log ANTI JOIN stock_resources USING (res_id)
UNION ALL
SELECT 'reorders', order_id, 'res_id', res_id FROM reorders ANTI JOIN stock_resources USING (res_id)
