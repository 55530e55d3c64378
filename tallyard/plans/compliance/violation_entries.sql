-- The violation record of each resource change on a closed day.
WITH changes AS (
    SELECT DISTINCT *,
           CASE WHEN ts::DATE IN (SELECT holiday_date FROM holidays) THEN 'HOLIDAY_RESTRICTION'
                WHEN isodow(ts) <= 5 THEN 'WEEKDAY_RESTRICTION' END AS restriction_type
    FROM row_changes
    WHERE table_name = 'RESOURCES' AND op IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT seq, ts AS violation_date, user_name, op AS attempted_operation,
       table_name AS attempted_table, restriction_type,
       CASE op
           WHEN 'INSERT' THEN concat('Attempted to insert resource: ', new_row.name,
                                     ' (ID would be: ', res_id, ')')
           WHEN 'UPDATE' THEN concat('Attempted to update resource ID: ', res_id,
                                     ' from ', old_row.name, ' to ', new_row.name)
           ELSE concat('Attempted to delete resource ID: ', res_id, ' (', old_row.name, ')')
       END AS violation_details,
       ip_address,
       concat('SID: ', sid, ', Module: ', module_name, ', Action: ', action_name) AS session_info
FROM changes
WHERE restriction_type IS NOT NULL
