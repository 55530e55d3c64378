-- An audit entry for each crossing up to the one that raises the resource's order.
WITH crossings AS (
    SELECT DISTINCT seq, ts, res_id, old_row, new_row, new_row.threshold AS threshold
    FROM row_changes
    WHERE table_name = 'RESOURCES' AND op = 'UPDATE'
      AND isodow(ts) > 5 AND ts::DATE NOT IN (SELECT holiday_date FROM holidays)
      AND old_row.stock_level >= old_row.threshold AND new_row.stock_level < new_row.threshold
      AND res_id NOT IN (SELECT res_id FROM reorders WHERE status IN ('Pending', 'Approved', 'Ordered'))
), sized AS (
    SELECT seq, ts, c.res_id, old_row, new_row,
           count(log_id) AS draws,
           (sum(quantity_used) * 100)::HUGEINT AS used,
           greatest((37 * used + 50 * draws) // (100 * draws), round(2 * threshold))::BIGINT AS units,
           if(units > 0, units, 2 * threshold)::DECIMAL(20, 2) AS size,
           size BETWEEN 0.01 AND 99999999.99 AS fits
    FROM crossings c
    LEFT JOIN usage_log u ON u.res_id = c.res_id AND date_used BETWEEN ts - INTERVAL 30 DAY AND ts
    GROUP BY seq, ts, c.res_id, old_row, new_row, threshold
)
SELECT seq, res_id,
       if(fits, 'AUTO_REORDER', 'AUTO_REORDER_ERROR') AS operation_type,
       if(fits, 'SUCCESS', 'ERROR') AS status,
       if(fits, concat('{"old_stock":', old_row.stock_level, ',"threshold":', old_row.threshold, '}'),
          NULL) AS old_values,
       if(fits, concat('{"new_stock":', new_row.stock_level, ',"reorder_qty":', size, '}'), NULL)
           AS new_values,
       if(fits, concat('Automatic reorder triggered for ', new_row.name),
          'Failed to create auto-reorder: The order quantity must be from 0.01 to 99999999.99')
           AS error_message
FROM sized
QUALIFY count(*) FILTER (fits) OVER (
    PARTITION BY res_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) = 0
