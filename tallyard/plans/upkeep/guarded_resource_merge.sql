-- The resources after each one's last valid change on an open day.
WITH deciding AS (
    SELECT * FROM row_changes
    WHERE table_name = 'RESOURCES'
      AND isodow(ts) > 5 AND ts::DATE NOT IN (SELECT holiday_date FROM holidays)
      AND (op = 'DELETE' OR op IN ('INSERT', 'UPDATE')
           AND new_row.name <> '' AND new_row.stock_level >= 0 AND new_row.threshold > 0)
    QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT * FROM stock_resources ANTI JOIN deciding USING (res_id)
UNION ALL
SELECT res_id, new_row.name, new_row.stock_level, new_row.threshold, new_row.unit_of_measure,
       new_row.category, new_row.supplier_id, new_row.unit_price, ts
FROM deciding WHERE op <> 'DELETE'
