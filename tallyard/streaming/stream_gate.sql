-- The gate's verdict on each resource change, once the whole feed has arrived.
WITH changes AS (
    SELECT DISTINCT seq, ts, op, res_id, user_name,
           CASE WHEN ts::DATE IN (SELECT holiday_date FROM holidays) THEN 'HOLIDAY_RESTRICTION'
                WHEN isodow(ts) <= 5 THEN 'WEEKDAY_RESTRICTION' END AS restriction
    FROM row_changes
    WHERE table_name = 'RESOURCES' AND op IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT seq, ts, op, res_id, user_name, restriction IS NULL AS allowed, restriction,
       CASE op WHEN 'INSERT' THEN -20901 WHEN 'UPDATE' THEN -20903 ELSE -20905 END
           - (restriction = 'HOLIDAY_RESTRICTION')::INT AS error_code
FROM changes
