-- Stock on hand assigned to the newest receipts; what they do not explain comes last.
WITH receipts AS (
    SELECT res_id, order_id, actual_delivery, quantity
    FROM reorders
    WHERE status = 'Delivered' AND quantity > 0 AND actual_delivery < TIMESTAMP '2025-12-31'
    UNION ALL
    SELECT res_id, NULL, NULL, stock_level FROM stock_resources
), layers AS (
    SELECT *, row_number() OVER newest AS layer,
           least(quantity, stock_level - (sum(quantity) OVER newest - quantity)) AS taken
    FROM receipts JOIN stock_resources USING (res_id)
    WINDOW newest AS (PARTITION BY res_id ORDER BY actual_delivery DESC NULLS LAST, order_id DESC)
)
SELECT res_id, layer, category, order_id, DATE '2025-12-31' - actual_delivery::DATE AS age_days,
       taken::DECIMAL(10, 2) AS on_hand,
       (taken::DECIMAL(20, 2) * unit_price)::DECIMAL(38, 4) AS stock_value
FROM layers
WHERE taken > 0
