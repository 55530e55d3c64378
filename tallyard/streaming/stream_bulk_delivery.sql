-- Receipt lines booked one at a time, summed up per resource.
WITH RECURSIVE calls AS (
    SELECT DISTINCT * FROM delivery_batches WHERE len(res_ids) = len(quantities)
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY ts, seq, line) AS turn
    FROM (SELECT seq, ts, generate_subscripts(res_ids, 1) AS line,
                 unnest(res_ids) AS res_id, unnest(quantities) AS quantity
          FROM calls)
), ledger (res_id, turn, booked, balance, stamp) AS (
    SELECT res_id, 0::BIGINT, false, stock_level::DECIMAL(20, 2), last_updated FROM stock_resources
    UNION ALL
    SELECT n.res_id, n.turn, quantity >= 0 OR balance + quantity >= 0 AS fits,
           balance + if(fits, quantity, 0), if(fits, ts, stamp)
    FROM ledger l JOIN lines n ON n.res_id = l.res_id AND n.turn = l.turn + 1
)
SELECT res_id, arg_max(balance, turn) AS stock_level, count(*) FILTER (booked) AS succeeded,
       max(turn) - succeeded AS failed, arg_max_null(stamp, turn) AS last_updated
FROM ledger
GROUP BY res_id
