-- The accepted requests as new rows of the usage log.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY ts, seq) AS turn
    FROM (SELECT DISTINCT * FROM usage_requests)
), ledger (res_id, turn, accepted, balance) AS (
    SELECT res_id, 0, false, stock_level FROM stock_resources
    UNION ALL
    SELECT q.res_id, q.turn, quantity_used > 0 AND quantity_used <= balance AS fits,
           balance - if(fits, quantity_used, 0)
    FROM ledger l JOIN requests q ON q.res_id = l.res_id AND q.turn = l.turn + 1
)
SELECT (SELECT coalesce(max(log_id), 0) FROM usage_log) + row_number() OVER (ORDER BY ts, seq)
           AS log_id,
       seq, res_id, ts AS date_used, quantity_used,
       nullif(department, '') AS department, nullif(operator_id, '') AS operator_id,
       nullif(equipment_used, '') AS equipment_used, nullif(notes, '') AS notes
FROM requests JOIN ledger USING (res_id, turn)
WHERE accepted
