-- The audit trail of all three tables, once the whole feed has arrived.
WITH changes AS (
    SELECT DISTINCT *,
           [CASE table_name
                WHEN 'RESOURCES' THEN '{"name":' || coalesce(to_json(r['name']), 'null')
                || ',"stock_level":' || coalesce(r['stock_level']::VARCHAR, 'null')
                || if(op = 'DELETE', ',"supplier_id":' || coalesce(r['supplier_id']::VARCHAR, 'null'),
                      ',"threshold":' || coalesce(r['threshold']::VARCHAR, 'null'))
                || if(op = 'UPDATE', ',"unit_price":' || coalesce(r['unit_price']::VARCHAR, 'null'), '')
                WHEN 'USAGE_LOG' THEN '{"res_id":' || res_id
                || ',"date_used":' || coalesce(strftime(r['date_used'], '"%Y-%m-%d %H:%M:%S"'), 'null')
                || ',"quantity_used":' || coalesce(r['quantity_used']::VARCHAR, 'null')
                || ',"department":' || coalesce(to_json(r['department']), 'null')
            END || '}'
            FOR r IN [old_row, new_row]] AS images
    FROM row_changes
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
      AND (table_name IN ('USAGE_LOG', 'REORDERS') OR table_name = 'RESOURCES'
           AND isodow(ts) > 5 AND ts::DATE NOT IN (SELECT holiday_date FROM holidays))
)
SELECT seq, table_name, op AS operation_type, ts AS operation_date, user_name,
       CASE table_name WHEN 'RESOURCES' THEN res_id WHEN 'USAGE_LOG' THEN log_id
                       ELSE order_id END::VARCHAR AS record_id,
       'SUCCESS' AS status,
       if(op <> 'INSERT', images[1], NULL) AS old_values,
       if(op <> 'DELETE', images[2], NULL) AS new_values
FROM changes
