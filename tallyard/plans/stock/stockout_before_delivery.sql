-- The days between running out and the next due order.
WITH recent AS (
    SELECT res_id, count(*) AS draws, (sum(quantity_used) * 100)::HUGEINT AS used
    FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-01' GROUP BY res_id
), active AS (
    SELECT res_id, count(*) AS orders,
           min(expected_delivery) FILTER (expected_delivery >= TIMESTAMP '2025-12-31') AS next_due
    FROM reorders WHERE status IN ('Pending', 'Approved', 'Ordered') GROUP BY res_id
)
SELECT res_id,
       ((stock_level * 100)::HUGEINT * draws // used)::BIGINT AS days_until_stockout,
       coalesce(orders, 0) AS active_orders,
       next_due,
       CASE WHEN next_due IS NOT NULL
            THEN greatest(next_due::DATE - DATE '2025-12-31' - days_until_stockout, 0)
       END AS gap_days,
       CASE WHEN orders IS NULL THEN 'NO_ORDER'
            WHEN next_due IS NULL THEN 'NO_DUE_DATE'
            WHEN gap_days > 0 THEN 'GAP'
            ELSE 'COVERED' END AS coverage
FROM stock_resources JOIN recent USING (res_id) LEFT JOIN active USING (res_id)
WHERE used > 0
