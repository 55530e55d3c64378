-- The verdict on each request for an order, with each supplier's orders placed one at a time.
-- Quantities and prices are hundredths here, and values ten-thousandths.
WITH RECURSIVE agreed AS (
    SELECT res_id, supplier_id, stock_level, threshold,
           (if(unit_price > 0, unit_price, NULL) * 100)::HUGEINT AS price,
           (if(weekly_capacity < 0, 0, weekly_capacity) * 10000)::HUGEINT AS capacity,
           (greatest(min_order_value, 0) * 10000)::HUGEINT AS minimum,
           greatest((minimum + price - 1) // price, 1) AS smallest, capacity // price AS largest,
           if(lead_weeks IS NULL, 7, 7 * least(greatest(lead_weeks, 0), 520)) AS lead_days
    FROM stock_resources LEFT JOIN supplier_terms USING (supplier_id)
), rated AS (
    SELECT q.*, count(log_id) AS draws, (sum(quantity_used) * 100)::HUGEINT AS used
    FROM (SELECT DISTINCT * FROM reorder_requests) q
    LEFT JOIN usage_log u ON u.res_id = q.res_id AND date_used >= ts - INTERVAL 30 DAY
    GROUP BY ALL
), active AS (
    SELECT DISTINCT res_id, true AS on_order FROM reorders
    WHERE status IN ('Pending', 'Approved', 'Ordered')
), sized AS (
    SELECT *, ((30 + lead_days) * used + 50 * draws) // (100 * draws) AS cover,
           greatest(cover, round(2 * threshold)::HUGEINT) AS units,
           if(units > 0, 100 * units, (200 * threshold)::HUGEINT) AS wanted,
           least(greatest(wanted, smallest), largest) AS size,
           wanted > 0 AND size BETWEEN smallest AND 9999999999 AS fits
    FROM rated LEFT JOIN agreed USING (res_id) LEFT JOIN active USING (res_id)
), judged AS (
    SELECT *, CASE WHEN threshold IS NULL THEN 'UNKNOWN_RESOURCE'
                   WHEN stock_level >= threshold THEN 'NOT_LOW'
                   WHEN on_order OR bool_or(fits) OVER earlier THEN 'ACTIVE_ORDER'
                   WHEN largest < smallest THEN 'NO_LOT'
                   WHEN NOT fits THEN 'INVALID_QUANTITY'
                   ELSE 'CREATED' END AS verdict
    FROM sized
    WINDOW earlier AS (
        PARTITION BY res_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), queued AS MATERIALIZED (
    SELECT res_id, supplier_id, capacity, size * price AS worth,
           floor((ts::DATE - DATE '2025-12-31') / 7)::BIGINT AS asked_in,
           row_number() OVER (PARTITION BY supplier_id ORDER BY ts, seq) AS turn
    FROM judged WHERE verdict = 'CREATED' AND largest IS NOT NULL
), booked AS (
    SELECT supplier_id, list({
               'placed_in': floor((order_date::DATE - DATE '2025-12-31') / 7)::BIGINT,
               'worth': (greatest(quantity, 0) * 100)::HUGEINT * price
           }) AS taken
    FROM reorders JOIN agreed USING (res_id) WHERE status <> 'Cancelled'
    GROUP BY ALL
), placed AS (
    SELECT supplier_id, 0::BIGINT AS turn, NULL::BIGINT AS res_id, NULL::BIGINT AS placed_in,
           coalesce(taken, []) AS taken
    FROM supplier_terms LEFT JOIN booked USING (supplier_id)
    UNION ALL
    SELECT supplier_id, turn, res_id, roomy[1],
           list_append(taken, {'placed_in': roomy[1], 'worth': worth})
    FROM (
        SELECT q.*, taken, [
                   tried FOR tried IN range(asked_in, asked_in + 5)
                   IF coalesce(list_sum([it.worth FOR it IN taken IF it.placed_in = tried]), 0)
                      <= capacity - worth
               ] AS roomy
        FROM placed p JOIN queued q ON q.supplier_id = p.supplier_id AND q.turn = p.turn + 1
    )
)
SELECT seq, res_id, approved_by,
       if(turn > 0 AND placed_in IS NULL AND verdict <> 'INVALID_QUANTITY', 'NO_CAPACITY', verdict)
           AS outcome,
       CASE outcome WHEN 'UNKNOWN_RESOURCE' THEN -20004 WHEN 'NOT_LOW' THEN -20002
                    WHEN 'ACTIVE_ORDER' THEN -20003 END AS error_code,
       (if(outcome = 'CREATED', size, NULL)::BIGINT * 0.01)::DECIMAL(10, 2) AS quantity,
       if(outcome = 'CREATED', greatest(ts, TIMESTAMP '2025-12-31' + to_weeks(placed_in)), NULL)
           AS order_date,
       order_date + to_days(lead_days) AS expected_delivery
FROM judged LEFT JOIN placed USING (res_id)
