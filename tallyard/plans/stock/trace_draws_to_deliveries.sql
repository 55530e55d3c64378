-- Draws and sources as ranges of their running totals, joined where the ranges overlap.
WITH draws AS (
    SELECT *, sum(quantity_used) OVER (PARTITION BY res_id ORDER BY date_used, log_id) AS drawn
    FROM usage_log WHERE quantity_used > 0 AND date_used < TIMESTAMP '2025-12-31'
), receipts AS (
    SELECT res_id, order_id, actual_delivery, quantity
    FROM reorders SEMI JOIN stock_resources USING (res_id)
    WHERE status = 'Delivered' AND quantity > 0 AND actual_delivery < TIMESTAMP '2025-12-31'
), openings AS (
    SELECT res_id, greatest(stock_level, 0)
               + (SELECT coalesce(sum(quantity_used), 0) FROM draws d WHERE d.res_id = r.res_id)
               - (SELECT coalesce(sum(quantity), 0) FROM receipts c WHERE c.res_id = r.res_id)
               AS opening
    FROM stock_resources r
), sources AS (
    SELECT *, sum(quantity) OVER (
                  PARTITION BY res_id ORDER BY actual_delivery NULLS FIRST, order_id) AS received
    FROM (FROM receipts UNION ALL BY NAME
          SELECT res_id, opening AS quantity FROM openings WHERE opening > 0)
)
SELECT log_id, row_number() OVER (PARTITION BY log_id ORDER BY received) AS part,
       res_id, department, order_id,
       (least(drawn, received) - greatest(drawn - quantity_used, received - quantity))
           ::DECIMAL(10, 2) AS quantity,
       date_used::DATE - actual_delivery::DATE AS days_held
FROM draws JOIN sources USING (res_id)
WHERE drawn - quantity_used < received AND received - sources.quantity < drawn
