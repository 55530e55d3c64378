-- The combined gate's verdict on each resource change.
WITH changes AS (
    SELECT DISTINCT seq, op, res_id,
           CASE WHEN ts::DATE IN (SELECT holiday_date FROM holidays) THEN 'HOLIDAY_RESTRICTION'
                WHEN isodow(ts) <= 5 THEN 'WEEKDAY_RESTRICTION' END AS restriction
    FROM row_changes
    WHERE table_name = 'RESOURCES' AND op IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT seq, op, res_id, restriction IS NULL AS allowed, restriction,
       CASE WHEN allowed THEN NULL WHEN op = 'INSERT' THEN -20907 WHEN op = 'UPDATE' THEN -20908
            ELSE -20909 END AS error_code,
       op || ' restricted: ' || restriction AS error_message,
       if(allowed, NULL, 'Compound trigger prevented operation on resource ID: ' || res_id)
           AS violation_details
FROM changes
