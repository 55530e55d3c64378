-- Each resource's requests one at a time in true time order, however they arrived.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY ts, seq) AS turn
    FROM (SELECT DISTINCT res_id, seq, ts, quantity_used FROM usage_requests)
    WHERE quantity_used > 0
), replay AS (
    SELECT res_id, threshold, 0::BIGINT AS turn, stock_level::DECIMAL(20, 2) AS stock,
           []::STRUCT(drawn TIMESTAMP, used HUGEINT)[] AS recent, 0::BIGINT AS cycle,
           NULL::TIMESTAMP AS due, NULL::DECIMAL(20, 2) AS ordered, false AS raises, true AS fits
    FROM stock_resources
    UNION ALL
    SELECT res_id, threshold, turn, left_over, kept, cycle + orders::INT,
           CASE WHEN orders THEN ts + INTERVAL 7 DAY WHEN waits THEN due END,
           if(orders, size, ordered), orders, accepts
    FROM (
        SELECT *, coalesce(list_sum([it.used FOR it IN kept]), 0) AS used,
               greatest(len(kept), 1) AS uses,
               greatest((37 * used + 50 * uses) // (100 * uses), round(2 * threshold)) AS units,
               if(units > 0, units::BIGINT, 2 * threshold) AS size,
               left_over < threshold AND NOT waits AND size BETWEEN 0.01 AND 99999999.99 AS orders
        FROM (
            SELECT *, [it FOR it IN seen IF it.drawn >= ts - INTERVAL 30 DAY] AS kept
            FROM (
                SELECT q.res_id, threshold, q.turn, ts, cycle, due, ordered,
                       coalesce(due > ts, false) AS waits,
                       stock + if(due <= ts, ordered, 0) AS held,
                       quantity_used <= held AS accepts,
                       held - if(accepts, quantity_used, 0) AS left_over,
                       {'drawn': ts, 'used': (quantity_used * 100)::HUGEINT} AS draw,
                       if(accepts, list_append(recent, draw), recent) AS seen
                FROM replay r JOIN requests q ON q.res_id = r.res_id AND q.turn = r.turn + 1
            )
        )
    )
)
SELECT res_id, cycle, min(seq) FILTER (raises) AS order_id, min(ts) AS order_date,
       min(due) AS delivery_date, min(stock) FILTER (raises) AS stock_after,
       min(ordered)::DECIMAL(10, 2) AS quantity,
       coalesce(sum(quantity_used) FILTER (NOT fits AND NOT raises), 0)::DECIMAL(20, 2)
           AS refused_quantity
FROM replay JOIN requests USING (res_id, turn)
WHERE due IS NOT NULL
GROUP BY res_id, cycle
