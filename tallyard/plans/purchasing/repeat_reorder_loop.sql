-- Each resource's draws one at a time, carrying its stock, open order and accepted draws along.
WITH RECURSIVE draws AS (
    SELECT res_id, log_id, date_used, quantity_used,
           row_number() OVER (PARTITION BY res_id ORDER BY date_used, log_id) AS turn
    FROM usage_log WHERE quantity_used > 0
), replay AS (
    SELECT res_id, threshold, 0::BIGINT AS turn, stock_level::DECIMAL(20, 2) AS stock,
           []::STRUCT(drawn TIMESTAMP, used HUGEINT)[] AS recent, 0::BIGINT AS cycle,
           NULL::TIMESTAMP AS due, NULL::DECIMAL(20, 2) AS ordered, false AS raises, true AS fits
    FROM stock_resources
    UNION ALL
    SELECT res_id, threshold, turn, left_over, kept, cycle + orders::INT,
           CASE WHEN orders THEN date_used + INTERVAL 7 DAY WHEN waits THEN due END,
           if(orders, size, ordered), orders, accepts
    FROM (
        SELECT *, coalesce(list_sum([it.used FOR it IN kept]), 0) AS used,
               greatest(len(kept), 1) AS uses,
               greatest((37 * used + 50 * uses) // (100 * uses), round(2 * threshold)) AS units,
               if(units > 0, units::BIGINT, 2 * threshold) AS size,
               left_over < threshold AND NOT waits AND size BETWEEN 0.01 AND 99999999.99 AS orders
        FROM (
            SELECT *, [it FOR it IN seen IF it.drawn >= date_used - INTERVAL 30 DAY] AS kept
            FROM (
                SELECT d.res_id, threshold, d.turn, date_used, cycle, due, ordered,
                       coalesce(due > date_used, false) AS waits,
                       stock + if(due <= date_used, ordered, 0) AS held,
                       quantity_used <= held AS accepts,
                       held - if(accepts, quantity_used, 0) AS left_over,
                       {'drawn': date_used, 'used': (quantity_used * 100)::HUGEINT} AS draw,
                       if(accepts, list_append(recent, draw), recent) AS seen
                FROM replay r JOIN draws d ON d.res_id = r.res_id AND d.turn = r.turn + 1
            )
        )
    )
)
SELECT res_id, cycle, min(log_id) FILTER (raises) AS log_id,
       min(date_used) FILTER (raises) AS order_date, min(stock) FILTER (raises) AS stock_after,
       min(ordered)::DECIMAL(10, 2) AS quantity,
       coalesce(sum(quantity_used) FILTER (NOT fits AND NOT raises), 0)::DECIMAL(20, 2)
           AS refused_quantity
FROM replay JOIN draws USING (res_id, turn)
WHERE due IS NOT NULL
GROUP BY res_id, cycle
