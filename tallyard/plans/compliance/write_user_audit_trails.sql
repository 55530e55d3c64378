-- Every audit entry with its place in its user's trail.
SELECT audit_id, user_name,
       row_number() OVER (PARTITION BY user_name ORDER BY operation_date, audit_id) AS entry_no,
       operation_date, table_name, operation_type, record_id, status
FROM audit_log
