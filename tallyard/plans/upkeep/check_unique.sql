-- Values that repeat in a column that should be unique.
WITH keys (table_name, column_name, key_value) AS (
    SELECT 'stock_resources', 'name', name FROM stock_resources
    UNION ALL SELECT 'holidays', 'holiday_date', holiday_date::VARCHAR FROM holidays
    UNION ALL SELECT 'suppliers', 'supplier_id', supplier_id::VARCHAR FROM suppliers
    UNION ALL SELECT 'stock_resources', 'res_id', res_id::VARCHAR FROM stock_resources
    UNION ALL SELECT 'usage_log', 'log_id', log_id::VARCHAR FROM usage_log
    UNION ALL SELECT 'reorders', 'order_id', order_id::VARCHAR FROM reorders
    UNION ALL SELECT 'holidays', 'holiday_id', holiday_id::VARCHAR FROM holidays
    UNION ALL SELECT 'audit_log', 'audit_id', audit_id::VARCHAR FROM audit_log
    UNION ALL SELECT 'security_violations', 'violation_id', violation_id::VARCHAR
              FROM security_violations
    UNION ALL SELECT 'usage_requests', 'seq', seq::VARCHAR FROM usage_requests
    UNION ALL SELECT 'reorder_requests', 'seq', seq::VARCHAR FROM reorder_requests
    UNION ALL SELECT 'status_events', 'seq', seq::VARCHAR FROM status_events
    UNION ALL SELECT 'delivery_batches', 'seq', seq::VARCHAR FROM delivery_batches
    UNION ALL SELECT 'row_changes', 'seq', seq::VARCHAR FROM row_changes
)
SELECT *, count(*) AS occurrences FROM keys GROUP BY ALL HAVING occurrences > 1
