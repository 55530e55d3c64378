-- Posted usage per resource, with the order that its fall below the threshold raises.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY ts, seq) AS turn
    FROM (SELECT DISTINCT * FROM usage_requests)
), ledger (res_id, turn, ts, taken, balance) AS (
    SELECT res_id, 0, NULL::TIMESTAMP, NULL::DECIMAL(10, 2), stock_level FROM stock_resources
    UNION ALL
    SELECT q.res_id, q.turn, q.ts,
           if(quantity_used > 0 AND quantity_used <= balance, quantity_used, NULL) AS drawn,
           balance - coalesce(drawn, 0)
    FROM ledger l JOIN requests q ON q.res_id = l.res_id AND q.turn = l.turn + 1
), draws AS (
    SELECT res_id, 0 AS turn, date_used AS ts, quantity_used AS taken FROM usage_log
    UNION ALL
    SELECT res_id, turn, ts, taken FROM ledger WHERE taken IS NOT NULL
), crossings AS (
    SELECT l.res_id, l.ts AS crossed_at,
           count(*) AS n, (sum(d.taken) * 100)::HUGEINT AS used,
           greatest((37 * used + 50 * n) // (100 * n), round(2 * threshold))::BIGINT AS units,
           if(units > 0, units, 2 * threshold) AS size
    FROM ledger l
    JOIN stock_resources r ON r.res_id = l.res_id
    JOIN draws d ON d.res_id = l.res_id AND d.turn <= l.turn
                AND d.ts BETWEEN l.ts - INTERVAL 30 DAY AND l.ts
    WHERE balance + l.taken >= threshold AND balance < threshold
    GROUP BY l.res_id, l.ts, threshold
), raised AS (
    SELECT res_id, size, crossed_at + INTERVAL 7 DAY AS expected_delivery
    FROM crossings
    WHERE size <= 99999999.99
      AND res_id NOT IN (SELECT res_id FROM reorders WHERE status IN ('Pending', 'Approved', 'Ordered'))
), totals AS (
    SELECT res_id, max(balance) AS opening_stock, count(taken) AS accepted,
           max(turn) - count(taken) AS rejected, min(balance) AS closing_stock
    FROM ledger GROUP BY res_id
)
SELECT totals.*, crossed_at, raised.size::DECIMAL(10, 2) AS order_quantity, expected_delivery
FROM totals LEFT JOIN crossings USING (res_id) LEFT JOIN raised USING (res_id)
