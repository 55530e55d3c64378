-- The DENIED audit entry of each resource change on a closed day.
WITH changes AS (
    SELECT DISTINCT *,
           CASE WHEN ts::DATE IN (SELECT holiday_date FROM holidays) THEN 'HOLIDAY_RESTRICTION'
                WHEN isodow(ts) <= 5 THEN 'WEEKDAY_RESTRICTION' END AS restriction,
           ['{"name":' || coalesce(to_json(r['name']), 'null')
                || ',"stock_level":' || coalesce(r['stock_level']::VARCHAR, 'null')
                || ',"threshold":' || coalesce(r['threshold']::VARCHAR, 'null')
                || if(op = 'UPDATE', ',"unit_price":' || coalesce(r['unit_price']::VARCHAR, 'null'),
                      ',"supplier_id":' || coalesce(r['supplier_id']::VARCHAR, 'null')) || '}'
            FOR r IN [old_row, new_row]] AS images
    FROM row_changes
    WHERE table_name = 'RESOURCES' AND op IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT seq, op AS operation_type, ts AS operation_date, user_name, res_id::VARCHAR AS record_id,
       restriction,
       CASE op WHEN 'INSERT' THEN -20901 WHEN 'UPDATE' THEN -20903 ELSE -20905 END
           - (restriction = 'HOLIDAY_RESTRICTION')::INT AS error_code,
       'DENIED' AS status,
       'Operation restricted: ' || restriction AS error_message,
       if(op <> 'INSERT', images[1], NULL) AS old_values,
       if(op = 'UPDATE', images[2], NULL) AS new_values
FROM changes
WHERE restriction IS NOT NULL
