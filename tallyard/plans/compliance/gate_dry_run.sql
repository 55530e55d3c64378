-- The gate's verdict on each resource change, in words.
SELECT DISTINCT seq, res_id,
       op || CASE WHEN ts::DATE IN (SELECT holiday_date FROM holidays) THEN ' DENIED: ' || op
                      || ' operation not allowed on holidays. Please try on non-holiday days.'
                  WHEN isodow(ts) <= 5 THEN ' DENIED: ' || op
                      || ' operation not allowed on weekdays (Monday-Friday). Please try on weekends only.'
                  ELSE ' ALLOWED' END AS verdict
FROM row_changes
WHERE table_name = 'RESOURCES' AND op IN ('INSERT', 'UPDATE', 'DELETE')
