-- Violations per month, rule and operation, and those without a denial within a second.
WITH checked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM audit_log a
        WHERE a.status = 'DENIED' AND a.user_name = v.user_name
          AND a.table_name = v.attempted_table AND a.operation_type = v.attempted_operation
          AND a.operation_date BETWEEN v.violation_date AND v.violation_date + INTERVAL 1 SECOND
    ) AS audited
    FROM security_violations v
)
SELECT date_trunc('month', violation_date)::DATE AS month_start, restriction_type,
       attempted_operation, count(*) AS violations, count(DISTINCT user_name) AS users,
       count(*) FILTER (NOT audited) AS unaudited
FROM checked
GROUP BY ALL
