-- The audit entry of each resource change on an open day.
WITH changes AS (
    SELECT DISTINCT *,
           ['{"name":' || coalesce(to_json(r['name']), 'null')
                || ',"stock_level":' || coalesce(r['stock_level']::VARCHAR, 'null')
                || if(op = 'DELETE', ',"supplier_id":' || coalesce(r['supplier_id']::VARCHAR, 'null'),
                      ',"threshold":' || coalesce(r['threshold']::VARCHAR, 'null'))
                || if(op = 'UPDATE', ',"unit_price":' || coalesce(r['unit_price']::VARCHAR, 'null'), '')
                || '}'
            FOR r IN [old_row, new_row]] AS images
    FROM row_changes
    WHERE table_name = 'RESOURCES' AND op IN ('INSERT', 'UPDATE', 'DELETE')
      AND isodow(ts) > 5 AND ts::DATE NOT IN (SELECT holiday_date FROM holidays)
)
SELECT seq, table_name, op AS operation_type, ts AS operation_date, user_name,
       res_id::VARCHAR AS record_id, 'SUCCESS' AS status,
       if(op <> 'INSERT', images[1], NULL) AS old_values,
       if(op <> 'DELETE', images[2], NULL) AS new_values
FROM changes
