-- The valid requests that each resource's balance could not meet.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY ts, seq) AS turn
    FROM (SELECT DISTINCT * FROM usage_requests WHERE quantity_used > 0)
), ledger (res_id, turn, refused, balance) AS (
    SELECT res_id, 0, false, stock_level FROM stock_resources
    UNION ALL
    SELECT q.res_id, q.turn, quantity_used > balance AS short, balance - if(short, 0, quantity_used)
    FROM ledger l JOIN requests q ON q.res_id = l.res_id AND q.turn = l.turn + 1
)
SELECT res_id, name,
       min(ts) FILTER (refused) AS first_refused_at,
       count(*) FILTER (refused) AS refused_requests,
       (sum(quantity_used) FILTER (refused))::DECIMAL(20, 2) AS refused_quantity,
       coalesce(refused_quantity * unit_price, 0)::DECIMAL(38, 4) AS refused_value,
       1 - refused_quantity::DOUBLE / sum(quantity_used)::DOUBLE AS fill_rate
FROM requests JOIN ledger USING (res_id, turn) JOIN stock_resources USING (res_id)
GROUP BY res_id, name, unit_price
HAVING refused_requests > 0
