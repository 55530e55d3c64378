-- Balances after order events and requests are posted one at a time in one order.
WITH RECURSIVE moves AS (
    SELECT *, coalesce(lag(new_status) OVER history, status) AS old_status
    FROM (SELECT DISTINCT * FROM status_events) JOIN reorders USING (order_id)
    WHERE status NOT IN ('Delivered', 'Cancelled')
      AND new_status IN ('Pending', 'Approved', 'Ordered', 'Delivered', 'Cancelled')
    WINDOW history AS (
        PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) FILTER (new_status IN ('Delivered', 'Cancelled')) OVER history = 0
), calls AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY ts, is_request, seq) AS turn
    FROM (SELECT res_id, ts, false AS is_request, seq, NULL AS asked,
                 if(new_status = 'Delivered', quantity, 0) AS received,
                 (new_status IN ('Pending', 'Approved', 'Ordered'))::INT
                     - (old_status IN ('Pending', 'Approved', 'Ordered'))::INT AS opened
          FROM moves
          UNION
          SELECT res_id, ts, true, seq, quantity_used, 0, 0 FROM usage_requests)
), ledger (res_id, turn, ts, is_request, received, taken, balance, active) AS (
    SELECT res_id, 0, NULL::TIMESTAMP, false, 0::DECIMAL(20, 2), NULL::DECIMAL(10, 2),
           stock_level::DECIMAL(20, 2),
           (SELECT count(*) FROM reorders o
            WHERE o.res_id = r.res_id AND status IN ('Pending', 'Approved', 'Ordered'))
    FROM stock_resources r
    UNION ALL
    SELECT c.res_id, c.turn, c.ts, c.is_request, c.received,
           if(asked > 0 AND asked <= balance, asked, NULL) AS drawn,
           balance + c.received - coalesce(drawn, 0), active + opened
    FROM ledger l JOIN calls c ON c.res_id = l.res_id AND c.turn = l.turn + 1
), crossings AS (
    SELECT res_id, turn, ts, threshold FROM ledger JOIN stock_resources USING (res_id)
    WHERE balance + taken >= threshold AND balance < threshold AND active = 0
    QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY turn) = 1
), draws AS (
    SELECT res_id, 0 AS turn, date_used AS ts, quantity_used AS taken FROM usage_log
    UNION ALL
    SELECT res_id, turn, ts, taken FROM ledger WHERE taken IS NOT NULL
), raised AS (
    SELECT c.res_id, c.ts AS order_date, count(*) AS n, (sum(taken) * 100)::HUGEINT AS used,
           greatest((37 * used + 50 * n) // (100 * n), round(2 * threshold))::BIGINT AS units,
           if(units > 0, units, 2 * threshold)::DECIMAL(20, 2) AS order_quantity
    FROM crossings c
    JOIN draws d ON d.res_id = c.res_id AND d.turn <= c.turn
                AND d.ts BETWEEN c.ts - INTERVAL 30 DAY AND c.ts
    GROUP BY c.res_id, c.ts, threshold
)
SELECT res_id, arg_max(balance, turn) AS stock_level, count(taken) AS accepted,
       count(*) FILTER (is_request) - count(taken) AS rejected,
       sum(received)::DECIMAL(20, 2) AS delivered, order_date, order_quantity
FROM ledger LEFT JOIN raised USING (res_id)
GROUP BY res_id, order_date, order_quantity
