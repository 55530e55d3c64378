-- An entry for every change, under the next audit id if the log can take it.
WITH entries AS (
    SELECT DISTINCT seq, nullif(table_name, '') AS table_name, nullif(op, '') AS operation_type,
           ts AS operation_date, nullif(user_name, '') AS user_name,
           CASE table_name WHEN 'RESOURCES' THEN res_id WHEN 'USAGE_LOG' THEN log_id
                           WHEN 'REORDERS' THEN order_id END::VARCHAR AS record_id,
           if(table_name = 'RESOURCES'
                  AND (isodow(ts) <= 5 OR ts::DATE IN (SELECT holiday_date FROM holidays)),
              'DENIED', 'SUCCESS') AS status,
           nullif(ip_address, '') AS ip_address, nullif(session_id, '') AS session_id,
           nullif(machine_name, '') AS machine_name,
           length(table_name) BETWEEN 1 AND 50 AND length(user_name) BETWEEN 1 AND 100
               AND op IN ('INSERT', 'UPDATE', 'DELETE', 'AUTO_REORDER', 'AUTO_REORDER_ERROR')
               AND greatest(length(ip_address), length(session_id), 0) <= 50
               AND coalesce(length(machine_name), 0) <= 100 AS is_valid
    FROM row_changes
)
SELECT seq,
       if(is_valid,
          (SELECT coalesce(max(audit_id), 0) FROM audit_log)
              + row_number() OVER (PARTITION BY is_valid ORDER BY operation_date, seq),
          -1) AS audit_id,
       * EXCLUDE (seq, is_valid)
FROM entries
