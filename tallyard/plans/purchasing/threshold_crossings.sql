-- Weekend updates that take stock below the threshold.
SELECT DISTINCT seq, ts, res_id,
       old_row.stock_level AS old_stock, old_row.threshold AS old_threshold,
       new_row.stock_level AS new_stock, new_row.threshold AS new_threshold
FROM row_changes
WHERE table_name = 'RESOURCES' AND op = 'UPDATE'
  AND isodow(ts) > 5 AND ts::DATE NOT IN (SELECT holiday_date FROM holidays)
  AND old_stock >= old_threshold AND new_stock < new_threshold
