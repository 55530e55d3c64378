-- Requests posted twice, by arrival and by time, and the two results compared.
WITH RECURSIVE requests AS (
    SELECT *, max(ts) OVER by_arrival > ts AS late,
           row_number() OVER by_arrival AS arrival_turn,
           row_number() OVER (PARTITION BY res_id ORDER BY ts, seq) AS time_turn
    FROM (SELECT DISTINCT * FROM usage_requests)
    WINDOW by_arrival AS (PARTITION BY res_id ORDER BY seq)
), queues AS (
    SELECT res_id, quantity_used, unnest([false, true]) AS by_time,
           unnest([arrival_turn, time_turn]) AS turn
    FROM requests
), ledger (res_id, by_time, turn, accepted, balance) AS (
    SELECT res_id, unnest([false, true]), 0, false, stock_level FROM stock_resources
    UNION ALL
    SELECT q.res_id, q.by_time, q.turn, quantity_used > 0 AND quantity_used <= balance AS fits,
           balance - if(fits, quantity_used, 0)
    FROM ledger l JOIN queues q ON q.res_id = l.res_id AND q.by_time = l.by_time AND q.turn = l.turn + 1
)
SELECT q.res_id, count(*) AS requests, count(*) FILTER (late) AS late_requests,
       min(a.balance) AS closing_by_arrival, min(t.balance) AS closing_by_time,
       count(*) FILTER (a.accepted <> t.accepted) AS changed_verdicts
FROM requests q
JOIN ledger a ON a.res_id = q.res_id AND a.turn = arrival_turn AND NOT a.by_time
JOIN ledger t ON t.res_id = q.res_id AND t.turn = time_turn AND t.by_time
GROUP BY q.res_id
