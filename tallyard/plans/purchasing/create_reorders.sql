-- The verdict on each request for an order.
WITH rated AS (
    SELECT q.*, count(log_id) AS draws, (sum(quantity_used) * 100)::HUGEINT AS used
    FROM (SELECT DISTINCT * FROM reorder_requests) q
    LEFT JOIN usage_log u ON u.res_id = q.res_id AND date_used >= ts - INTERVAL 30 DAY
    GROUP BY ALL
), active AS (
    SELECT DISTINCT res_id, true AS on_order FROM reorders
    WHERE status IN ('Pending', 'Approved', 'Ordered')
), sized AS (
    SELECT *,
           greatest((37 * used + 50 * draws) // (100 * draws), round(2 * threshold))::BIGINT AS units,
           if(units > 0, units, 2 * threshold) AS size,
           size BETWEEN 0.01 AND 99999999.99 AS fits
    FROM rated LEFT JOIN stock_resources USING (res_id) LEFT JOIN active USING (res_id)
), judged AS (
    SELECT *, CASE WHEN threshold IS NULL THEN 'UNKNOWN_RESOURCE'
                   WHEN stock_level >= threshold THEN 'NOT_LOW'
                   WHEN on_order OR bool_or(fits) OVER earlier THEN 'ACTIVE_ORDER'
                   WHEN NOT fits THEN 'INVALID_QUANTITY'
                   ELSE 'CREATED' END AS outcome
    FROM sized
    WINDOW earlier AS (
        PARTITION BY res_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT seq, res_id, approved_by, outcome,
       CASE outcome WHEN 'UNKNOWN_RESOURCE' THEN -20004 WHEN 'NOT_LOW' THEN -20002
                    WHEN 'ACTIVE_ORDER' THEN -20003 END AS error_code,
       if(outcome = 'CREATED', size, NULL)::DECIMAL(10, 2) AS quantity,
       if(outcome = 'CREATED', ts, NULL) AS order_date,
       order_date + INTERVAL 7 DAY AS expected_delivery
FROM judged
