-- Allowed resource changes on unlisted anniversaries of yearly holidays.
SELECT seq, ts, op, res_id, user_name, min(holiday_name) AS holiday_name
FROM row_changes JOIN holidays ON strftime(holiday_date, '%m-%d') = strftime(ts, '%m-%d')
WHERE table_name = 'RESOURCES' AND op IN ('INSERT', 'UPDATE', 'DELETE')
  AND isodow(ts) > 5 AND ts::DATE NOT IN (SELECT holiday_date FROM holidays)
  AND is_recurring = 'Y' AND recurrence_type = 'YEARLY'
GROUP BY seq, ts, op, res_id, user_name
HAVING min(holiday_date) < ts::DATE
