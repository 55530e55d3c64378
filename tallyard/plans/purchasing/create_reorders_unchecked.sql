-- An order under the next id for every request that names a resource.
WITH sized AS (
    SELECT seq, ts, q.res_id, approved_by,
           count(log_id) AS draws,
           (sum(quantity_used) * 100)::HUGEINT AS used,
           greatest((37 * used + 50 * draws) // (100 * draws), round(2 * threshold))::BIGINT AS units
    FROM (SELECT DISTINCT * FROM reorder_requests) q
    JOIN stock_resources r ON r.res_id = q.res_id
    LEFT JOIN usage_log u ON u.res_id = q.res_id AND date_used >= ts - INTERVAL 30 DAY
    GROUP BY seq, ts, q.res_id, approved_by, threshold
)
SELECT (SELECT coalesce(max(order_id), 0) FROM reorders) + row_number() OVER (ORDER BY ts, seq)
           AS order_id,
       seq, res_id, ts AS order_date, units::DECIMAL(10, 2) AS quantity, 'Pending' AS status,
       approved_by
FROM sized
WHERE units BETWEEN 1 AND 99999999
