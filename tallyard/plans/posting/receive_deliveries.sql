-- Stock after the open orders whose first closing event is a delivery.
WITH closings AS (
    SELECT * FROM status_events WHERE new_status IN ('Delivered', 'Cancelled')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) = 1
), totals AS (
    SELECT res_id, count(*) AS arrived, sum(quantity) AS added, max(ts) AS stamp
    FROM reorders JOIN closings USING (order_id)
    WHERE new_status = 'Delivered' AND status NOT IN ('Delivered', 'Cancelled')
    GROUP BY res_id
)
SELECT res_id, coalesce(arrived, 0) AS deliveries, coalesce(added, 0)::DECIMAL(20, 2) AS delivered,
       (stock_level + delivered)::DECIMAL(20, 2) AS stock_level,
       coalesce(stamp, last_updated) AS last_updated
FROM stock_resources LEFT JOIN totals USING (res_id)
