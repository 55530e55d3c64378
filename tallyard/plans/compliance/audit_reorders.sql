-- The audit entry of each change to an order.
SELECT DISTINCT seq, table_name, op AS operation_type, ts AS operation_date, user_name,
       order_id::VARCHAR AS record_id, 'SUCCESS' AS status,
       CASE op
           WHEN 'INSERT' THEN concat(
               'New reorder for resource ID ', res_id, ', quantity: ',
               regexp_replace(rtrim(rtrim(new_row.quantity::VARCHAR, '0'), '.'), '^(-?)0\.', '\1.'))
           WHEN 'UPDATE' THEN concat(
               'Reorder ID ', order_id, ' status changed from ', old_row.status, ' to ', new_row.status)
           ELSE concat('Reorder ID ', order_id, ' deleted, was for resource ID ', res_id)
       END AS error_message
FROM row_changes
WHERE table_name = 'REORDERS' AND op IN ('INSERT', 'UPDATE', 'DELETE')
