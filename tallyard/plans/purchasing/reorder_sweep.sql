-- One system order attempt per supplied resource below its threshold.
WITH recent AS (
    SELECT res_id, count(*) AS draws, (sum(quantity_used) * 100)::HUGEINT AS used
    FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-01' GROUP BY res_id
), active AS (
    SELECT DISTINCT res_id, true AS on_order FROM reorders
    WHERE status IN ('Pending', 'Approved', 'Ordered')
), attempts AS (
    SELECT res_id, r.name, s.name AS supplier_name,
           greatest((37 * used + 50 * draws) // (100 * draws), round(2 * threshold))::BIGINT AS units,
           if(units > 0, units, 2 * threshold) AS size,
           CASE WHEN on_order THEN 'ACTIVE_ORDER'
                WHEN size NOT BETWEEN 0.01 AND 99999999.99 THEN 'INVALID_QUANTITY'
                ELSE 'CREATED' END AS outcome,
           outcome = 'CREATED' AS created
    FROM stock_resources r
    JOIN suppliers s USING (supplier_id)
    LEFT JOIN recent USING (res_id)
    LEFT JOIN active USING (res_id)
    WHERE stock_level < threshold
)
SELECT res_id, name, supplier_name, outcome,
       if(created, size, NULL)::DECIMAL(10, 2) AS quantity,
       if(created, 'Pending', NULL) AS status,
       if(created, TIMESTAMP '2025-12-31', NULL) AS order_date,
       order_date + INTERVAL 7 DAY AS expected_delivery,
       if(created, 'SYSTEM_AUTO', NULL) AS approved_by
FROM attempts
