-- Stock after the receipts that can be booked in full.
WITH lines AS (
    SELECT seq, ts, coalesce(delivery_date, ts) AS stamp,
           unnest(res_ids) AS res_id, unnest(quantities) AS quantity
    FROM (SELECT DISTINCT * FROM delivery_batches WHERE len(quantities) >= len(res_ids))
), booked AS (
    SELECT * FROM lines SEMI JOIN stock_resources USING (res_id)
    QUALIFY bool_and(coalesce(quantity >= 0, false)) OVER (PARTITION BY seq)
), totals AS (
    SELECT res_id, sum(quantity) AS added, last(stamp ORDER BY ts, seq) AS stamp
    FROM booked GROUP BY res_id
)
SELECT res_id, coalesce(added, 0)::DECIMAL(20, 2) AS delivered,
       (stock_level + delivered)::DECIMAL(20, 2) AS stock_level,
       coalesce(stamp, last_updated) AS last_updated
FROM stock_resources LEFT JOIN totals USING (res_id)
