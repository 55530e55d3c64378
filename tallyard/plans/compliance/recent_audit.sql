-- The five audit entries with the highest ids.
SELECT audit_id, table_name, operation_type, status,
       upper(strftime(operation_date, '%d-%b %H:%M')) AS op_time
FROM audit_log
ORDER BY audit_id DESC LIMIT 5
