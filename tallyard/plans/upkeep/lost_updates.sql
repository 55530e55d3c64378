-- Applicable updates whose old stock is not what the previous applicable change left.
WITH applied AS (
    SELECT DISTINCT * FROM row_changes
    WHERE table_name = 'RESOURCES'
      AND isodow(ts) > 5 AND ts::DATE NOT IN (SELECT holiday_date FROM holidays)
      AND (op = 'DELETE' OR op IN ('INSERT', 'UPDATE')
           AND new_row.name <> '' AND new_row.stock_level >= 0 AND new_row.threshold > 0)
)
SELECT seq, ts, res_id, user_name,
       lag(seq) OVER history AS overwritten_seq,
       lag(if(op = 'DELETE', NULL, new_row.stock_level), 1, stock_level) OVER history AS actual_stock,
       old_row.stock_level AS assumed_stock
FROM applied LEFT JOIN stock_resources USING (res_id)
WINDOW history AS (PARTITION BY res_id ORDER BY ts, seq)
QUALIFY op = 'UPDATE' AND assumed_stock <> actual_stock
