-- Daily outcomes when stock moves only on open weekend days.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY ts, seq) AS turn,
           ts::DATE IN (SELECT holiday_date FROM holidays) AS on_holiday
    FROM (SELECT DISTINCT * FROM usage_requests)
), ledger (res_id, turn, verdict, balance) AS (
    SELECT res_id, 0, '', stock_level FROM stock_resources
    UNION ALL
    SELECT q.res_id, q.turn,
           CASE WHEN quantity_used > balance THEN 'INSUFFICIENT_STOCK'
                WHEN coalesce(quantity_used, 0) <= 0 THEN 'INVALID_QUANTITY'
                WHEN on_holiday THEN 'HOLIDAY_RESTRICTION'
                WHEN isodow(ts) <= 5 THEN 'WEEKDAY_RESTRICTION'
                ELSE 'ACCEPTED' END AS decided,
           balance - if(decided = 'ACCEPTED', quantity_used, 0)
    FROM ledger l JOIN requests q ON q.res_id = l.res_id AND q.turn = l.turn + 1
)
SELECT ts::DATE AS request_day,
       coalesce(verdict, 'UNKNOWN_RESOURCE') AS outcome,
       CASE outcome WHEN 'UNKNOWN_RESOURCE' THEN -20001 WHEN 'INSUFFICIENT_STOCK' THEN -20002
                    WHEN 'INVALID_QUANTITY' THEN -20099 WHEN 'HOLIDAY_RESTRICTION' THEN -20904
                    WHEN 'WEEKDAY_RESTRICTION' THEN -20903 END AS error_code,
       count(*) AS requests,
       coalesce(sum(quantity_used), 0)::DECIMAL(20, 2) AS quantity
FROM requests LEFT JOIN ledger USING (res_id, turn)
GROUP BY request_day, outcome
