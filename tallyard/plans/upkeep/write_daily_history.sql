-- The rows and the range of ids on each day of the two logs.
SELECT 'usage_log' AS table_name, date_used::DATE AS stored_day, count(*) AS row_count,
       min(log_id) AS min_id, max(log_id) AS max_id
FROM usage_log GROUP BY ALL
UNION ALL
SELECT 'audit_log', operation_date::DATE, count(*), min(audit_id), max(audit_id)
FROM audit_log GROUP BY ALL
