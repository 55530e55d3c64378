-- Requests posted one at a time against each resource's balance.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY ts, seq) AS turn
    FROM (SELECT DISTINCT * FROM usage_requests)
), ledger (res_id, turn, opening, balance) AS (
    SELECT res_id, 0, stock_level, stock_level FROM stock_resources
    UNION ALL
    SELECT q.res_id, q.turn, balance,
           balance - if(quantity_used > 0 AND quantity_used <= balance, quantity_used, 0)
    FROM ledger l JOIN requests q ON q.res_id = l.res_id AND q.turn = l.turn + 1
)
SELECT seq, ts, res_id, quantity_used,
       CASE WHEN opening IS NULL THEN -20001
            WHEN quantity_used > opening THEN -20002
            WHEN balance = opening THEN -20099 END AS error_code,
       balance AS stock_after,
       CASE WHEN balance < least(opening, threshold) THEN 'WARNING: Stock level below threshold!' END
           AS warning
FROM requests LEFT JOIN ledger USING (res_id, turn) LEFT JOIN stock_resources USING (res_id)
