-- Each user's operations in the last 30 days, and whether they are among the five busiest.
SELECT user_name, count(*) AS operations, count(*) FILTER (status = 'DENIED') AS denied,
       count(*) FILTER (
           status = 'SUCCESS' AND table_name = 'RESOURCES'
           AND operation_type IN ('INSERT', 'UPDATE', 'DELETE')
           AND (isodow(operation_date) <= 5
                OR operation_date::DATE IN (SELECT holiday_date FROM holidays))
       ) AS passed_on_closed_days,
       row_number() OVER (ORDER BY count(*) DESC, user_name DESC) <= 5 AS among_busiest
FROM audit_log
WHERE operation_date >= TIMESTAMP '2025-12-01'
GROUP BY user_name
