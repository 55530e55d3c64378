-- The order that each resource's first usable crossing raises.
WITH crossings AS (
    SELECT DISTINCT seq, ts, res_id, new_row.threshold AS threshold
    FROM row_changes
    WHERE table_name = 'RESOURCES' AND op = 'UPDATE'
      AND isodow(ts) > 5 AND ts::DATE NOT IN (SELECT holiday_date FROM holidays)
      AND old_row.stock_level >= old_row.threshold AND new_row.stock_level < new_row.threshold
      AND res_id NOT IN (SELECT res_id FROM reorders WHERE status IN ('Pending', 'Approved', 'Ordered'))
), sized AS (
    SELECT seq, ts, c.res_id,
           count(log_id) AS draws,
           (sum(quantity_used) * 100)::HUGEINT AS used,
           greatest((37 * used + 50 * draws) // (100 * draws), round(2 * threshold))::BIGINT AS units,
           if(units > 0, units, 2 * threshold) AS size
    FROM crossings c
    LEFT JOIN usage_log u ON u.res_id = c.res_id AND date_used BETWEEN ts - INTERVAL 30 DAY AND ts
    GROUP BY seq, ts, c.res_id, threshold
)
SELECT res_id, seq, ts AS order_date, size::DECIMAL(10, 2) AS quantity, 'Pending' AS status,
       ts + INTERVAL 7 DAY AS expected_delivery
FROM sized
WHERE size BETWEEN 0.01 AND 99999999.99
QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY ts, seq) = 1
