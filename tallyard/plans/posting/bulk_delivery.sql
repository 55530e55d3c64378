-- Receipt lines booked one at a time, counted per call.
WITH RECURSIVE calls AS (
    SELECT DISTINCT *, coalesce(len(res_ids) = len(quantities), false) AS well_formed
    FROM delivery_batches
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY ts, seq, line) AS turn
    FROM (SELECT seq, ts, generate_subscripts(res_ids, 1) AS line,
                 unnest(res_ids) AS res_id, unnest(quantities) AS quantity
          FROM calls WHERE well_formed)
), ledger (res_id, turn, booked, balance) AS (
    SELECT res_id, 0, false, stock_level::DECIMAL(20, 2) FROM stock_resources
    UNION ALL
    SELECT n.res_id, n.turn, quantity >= 0 OR balance + quantity >= 0 AS fits,
           balance + if(fits, quantity, 0)
    FROM ledger l JOIN lines n ON n.res_id = l.res_id AND n.turn = l.turn + 1
)
SELECT seq, if(well_formed, NULL, -20007) AS error_code,
       count(*) FILTER (booked) AS succeeded,
       count(line) - succeeded AS failed,
       coalesce(sum(quantity) FILTER (booked), 0)::DECIMAL(20, 2) AS quantity_added
FROM calls LEFT JOIN lines USING (seq) LEFT JOIN ledger USING (res_id, turn)
GROUP BY seq, well_formed
