-- Each order under the status of its last valid event.
WITH valid AS (
    SELECT order_id, last(new_status ORDER BY ts, seq) AS new_status, count(DISTINCT seq) AS applied
    FROM status_events
    WHERE new_status IN ('Pending', 'Approved', 'Ordered', 'Delivered', 'Cancelled')
    GROUP BY order_id
)
SELECT order_id, res_id, o.status AS old_status, coalesce(new_status, o.status) AS status,
       coalesce(applied, 0) AS events_applied
FROM reorders o LEFT JOIN valid USING (order_id)
