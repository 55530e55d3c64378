-- Each order after its valid events up to the first that closes it.
WITH applied AS (
    SELECT e.* FROM (SELECT DISTINCT * FROM status_events) e JOIN reorders USING (order_id)
    WHERE status NOT IN ('Delivered', 'Cancelled')
      AND new_status IN ('Pending', 'Approved', 'Ordered', 'Delivered', 'Cancelled')
    QUALIFY count(*) FILTER (new_status IN ('Delivered', 'Cancelled')) OVER (
        PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
), moves AS (
    SELECT order_id, last(new_status ORDER BY ts, seq) AS moved_to,
           min(ts) FILTER (new_status = 'Approved') AS approved_at,
           first(updated_by ORDER BY ts, seq)
               FILTER (new_status = 'Approved' AND updated_by IS NOT NULL) AS approver,
           min(ts) FILTER (new_status = 'Delivered') AS delivered_at
    FROM applied GROUP BY order_id
)
SELECT order_id, res_id, coalesce(moved_to, status) AS status,
       coalesce(approval_date, approved_at) AS approval_date,
       coalesce(approved_by, approver) AS approved_by,
       coalesce(actual_delivery, delivered_at) AS actual_delivery
FROM reorders LEFT JOIN moves USING (order_id)
