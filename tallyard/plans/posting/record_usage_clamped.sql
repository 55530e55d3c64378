-- Requests granted one at a time until nothing is left.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY ts, seq) AS turn
    FROM (SELECT DISTINCT * FROM usage_requests WHERE quantity_used > 0)
), ledger (res_id, turn, granted, balance) AS (
    SELECT res_id, 0, NULL::DECIMAL(10, 2), stock_level FROM stock_resources
    UNION ALL
    SELECT q.res_id, q.turn, least(quantity_used, balance), balance - least(quantity_used, balance)
    FROM ledger l JOIN requests q ON q.res_id = l.res_id AND q.turn = l.turn + 1
    WHERE balance > 0
)
SELECT seq, ts, res_id, quantity_used AS requested, granted, balance AS stock_after
FROM requests JOIN ledger USING (res_id, turn)
