-- The week's ten latest denials.
SELECT audit_id, upper(strftime(operation_date, '%d-%b %H:%M')) AS op_time, user_name,
       operation_type, table_name, left(error_message, 50) AS message
FROM audit_log
WHERE operation_date >= TIMESTAMP '2025-12-24' AND status = 'DENIED'
ORDER BY operation_date DESC, audit_id DESC LIMIT 10
