-- Deliveries, then usage, then a sweep at the end of the period.
WITH RECURSIVE moves AS (
    SELECT order_id,
           coalesce(first(new_status ORDER BY ts, seq) FILTER (new_status IN ('Delivered', 'Cancelled')),
                    last(new_status ORDER BY ts, seq)) AS moved_to
    FROM status_events
    WHERE new_status IN ('Pending', 'Approved', 'Ordered', 'Delivered', 'Cancelled')
    GROUP BY order_id
), supply AS (
    SELECT res_id, sum(quantity) FILTER (moved_to = 'Delivered') AS added,
           bool_or(coalesce(moved_to, status) IN ('Pending', 'Approved', 'Ordered')) AS on_order
    FROM reorders LEFT JOIN moves USING (order_id)
    WHERE status NOT IN ('Delivered', 'Cancelled')
    GROUP BY res_id
), requests AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY ts, seq) AS turn
    FROM (SELECT DISTINCT * FROM usage_requests)
), ledger (res_id, turn, ts, taken, balance) AS (
    SELECT res_id, 0, NULL::TIMESTAMP, NULL::DECIMAL(10, 2),
           (stock_level + coalesce(added, 0))::DECIMAL(20, 2)
    FROM stock_resources LEFT JOIN supply USING (res_id)
    UNION ALL
    SELECT q.res_id, q.turn, q.ts,
           if(quantity_used > 0 AND quantity_used <= balance, quantity_used, NULL) AS drawn,
           balance - coalesce(drawn, 0)
    FROM ledger l JOIN requests q ON q.res_id = l.res_id AND q.turn = l.turn + 1
), recent AS (
    SELECT res_id, count(taken) AS n, (sum(taken) * 100)::HUGEINT AS hundredths
    FROM (SELECT res_id, ts, taken FROM ledger
          UNION ALL SELECT res_id, date_used, quantity_used FROM usage_log)
    WHERE ts >= TIMESTAMP '2025-12-29' GROUP BY res_id
), closing AS (
    SELECT res_id, coalesce(sum(taken), 0)::DECIMAL(20, 2) AS used, min(balance) AS closing_stock
    FROM ledger GROUP BY res_id
), swept AS (
    SELECT res_id,
           greatest((37 * hundredths + 50 * n) // (100 * n), round(2 * threshold))::BIGINT AS units,
           if(units > 0, units, 2 * threshold) AS size
    FROM stock_resources
    JOIN suppliers USING (supplier_id) JOIN closing USING (res_id)
    LEFT JOIN supply USING (res_id) LEFT JOIN recent USING (res_id)
    WHERE closing_stock < threshold AND on_order IS NOT true AND size BETWEEN 0.01 AND 99999999.99
)
SELECT res_id, stock_level AS opening_stock, coalesce(added, 0)::DECIMAL(20, 2) AS delivered,
       used, closing_stock, size::DECIMAL(10, 2) AS order_quantity
FROM stock_resources
JOIN closing USING (res_id) LEFT JOIN supply USING (res_id) LEFT JOIN swept USING (res_id)
