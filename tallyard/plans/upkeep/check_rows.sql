-- Every stored value that breaks a rule of its column.
WITH texts (table_name, row_id, column_name, width, content) AS (
    SELECT 'suppliers', supplier_id, 'name', 50, name FROM suppliers
    UNION ALL SELECT 'suppliers', supplier_id, 'contact', 50, contact FROM suppliers
    UNION ALL SELECT 'stock_resources', res_id, 'name', 50, name FROM stock_resources
    UNION ALL SELECT 'holidays', holiday_id, 'holiday_name', 100, holiday_name FROM holidays
    UNION ALL SELECT 'audit_log', audit_id, 'table_name', 50, table_name FROM audit_log
    UNION ALL SELECT 'audit_log', audit_id, 'user_name', 100, user_name FROM audit_log
    UNION ALL
    SELECT 'security_violations', violation_id,
           unnest(['user_name', 'attempted_operation', 'attempted_table', 'restriction_type']),
           unnest([100, 50, 50, 50]),
           unnest([user_name, attempted_operation, attempted_table, restriction_type])
    FROM security_violations
)
SELECT table_name, row_id, column_name, if(length(content) > width, 'TOO_LONG', 'REQUIRED') AS rule
FROM texts WHERE coalesce(length(content), 0) NOT BETWEEN 1 AND width
UNION ALL
SELECT 'stock_resources', res_id, 'supplier_id', 'REQUIRED' FROM stock_resources
WHERE supplier_id IS NULL
UNION ALL
SELECT 'stock_resources', res_id, 'stock_level', 'RANGE' FROM stock_resources WHERE stock_level < 0
UNION ALL
SELECT 'stock_resources', res_id, 'threshold', 'RANGE' FROM stock_resources WHERE threshold <= 0
UNION ALL
SELECT 'usage_log', log_id, 'quantity_used', 'RANGE' FROM usage_log WHERE quantity_used <= 0
UNION ALL
SELECT 'reorders', order_id, 'quantity', 'RANGE' FROM reorders WHERE quantity <= 0
UNION ALL
SELECT 'reorders', order_id, 'status', 'DOMAIN' FROM reorders
WHERE status NOT IN ('Pending', 'Approved', 'Ordered', 'Delivered', 'Cancelled')
UNION ALL
SELECT 'holidays', holiday_id, 'is_recurring', 'DOMAIN' FROM holidays
WHERE is_recurring NOT IN ('Y', 'N')
UNION ALL
SELECT 'audit_log', audit_id, 'operation_type', 'DOMAIN' FROM audit_log
WHERE operation_type NOT IN ('INSERT', 'UPDATE', 'DELETE', 'AUTO_REORDER', 'AUTO_REORDER_ERROR')
UNION ALL
SELECT 'audit_log', audit_id, 'status', 'DOMAIN' FROM audit_log
WHERE status NOT IN ('SUCCESS', 'DENIED', 'ERROR')
