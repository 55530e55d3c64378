-- The week's operations per table, operation and status.
SELECT table_name, operation_type, status, count(*) AS operation_count
FROM audit_log
WHERE operation_date >= TIMESTAMP '2025-12-24'
GROUP BY ALL
ORDER BY ALL NULLS LAST
