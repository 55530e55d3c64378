-- The week's five busiest users.
SELECT user_name, count(*) AS operation_count
FROM audit_log
WHERE operation_date >= TIMESTAMP '2025-12-24'
GROUP BY ALL
ORDER BY operation_count DESC, user_name DESC LIMIT 5
