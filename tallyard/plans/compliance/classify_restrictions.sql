-- The kind of day on which each change was made.
WITH days AS (
    SELECT DISTINCT seq, ts, ts::DATE IN (SELECT holiday_date FROM holidays) AS is_holiday,
           isodow(ts) <= 5 AS is_weekday
    FROM row_changes
)
SELECT *, CASE WHEN is_holiday THEN 'HOLIDAY_RESTRICTION'
               WHEN is_weekday THEN 'WEEKDAY_RESTRICTION' END AS restriction
FROM days
