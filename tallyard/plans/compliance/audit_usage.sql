-- The audit entry of each change to the usage log.
WITH changes AS (
    SELECT DISTINCT *,
           ['{"res_id":' || res_id
                || ',"date_used":' || coalesce(strftime(r['date_used'], '"%Y-%m-%d %H:%M:%S"'), 'null')
                || ',"quantity_used":' || coalesce(r['quantity_used']::VARCHAR, 'null')
                || ',"department":' || coalesce(to_json(r['department']), 'null') || '}'
            FOR r IN [old_row, new_row]] AS images
    FROM row_changes
    WHERE table_name = 'USAGE_LOG' AND op IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT seq, table_name, op AS operation_type, ts AS operation_date, user_name,
       log_id::VARCHAR AS record_id, 'SUCCESS' AS status,
       if(op <> 'INSERT', images[1], NULL) AS old_values,
       if(op <> 'DELETE', images[2], NULL) AS new_values
FROM changes
