-- Status events applied one at a time to their orders.
WITH RECURSIVE calls AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS turn
    FROM (SELECT DISTINCT * FROM status_events)
), states AS (
    SELECT order_id, 0 AS turn, NULL::VARCHAR AS outcome, NULL::VARCHAR AS old_status,
           status, approval_date, approved_by, actual_delivery
    FROM reorders
    UNION ALL
    SELECT s.order_id, c.turn,
           CASE WHEN status IN ('Delivered', 'Cancelled') THEN 'CLOSED_ORDER'
                WHEN new_status IN ('Pending', 'Approved', 'Ordered', 'Delivered', 'Cancelled')
                THEN 'APPLIED' ELSE 'INVALID_STATUS' END AS verdict,
           status,
           if(verdict = 'APPLIED', new_status, status),
           coalesce(approval_date, if(verdict = 'APPLIED' AND new_status = 'Approved', ts, NULL)),
           coalesce(approved_by, if(verdict = 'APPLIED' AND new_status = 'Approved', updated_by, NULL)),
           coalesce(actual_delivery, if(verdict = 'APPLIED' AND new_status = 'Delivered', ts, NULL))
    FROM states s JOIN calls c ON c.order_id = s.order_id AND c.turn = s.turn + 1
)
SELECT seq, order_id, new_status,
       coalesce(s.outcome, 'UNKNOWN_ORDER') AS outcome,
       CASE WHEN s.outcome IS NULL THEN -20006 WHEN s.outcome = 'CLOSED_ORDER' THEN -20005 END
           AS error_code,
       old_status, approval_date, approved_by, actual_delivery
FROM calls LEFT JOIN states s USING (order_id, turn)
