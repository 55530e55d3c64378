-- The holiday calendar by date.
SELECT holiday_id, holiday_date, holiday_name, is_recurring
FROM holidays
ORDER BY holiday_date, holiday_id
