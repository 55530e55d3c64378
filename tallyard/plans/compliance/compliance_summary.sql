-- The evidence on file and the gate on the snapshot's day, which is a Wednesday.
SELECT (SELECT count(*) FROM audit_log) AS audit_entries,
       (SELECT count(*) FROM security_violations) AS violations,
       count(*) AS holidays_defined,
       'ACTIVE (blocked)' AS gate_status,
       if(bool_or(holiday_date = DATE '2025-12-31'), 'HOLIDAY_RESTRICTION', 'WEEKDAY_RESTRICTION')
           AS restriction
FROM holidays
