-- The calls one at a time, carrying along the list of those that have failed.
WITH RECURSIVE calls AS (
    SELECT *, coalesce(len(quantities) >= len(res_ids), false) AS well_formed,
           row_number() OVER (ORDER BY ts, seq) AS turn
    FROM (SELECT DISTINCT * FROM delivery_batches)
), lines AS (
    SELECT turn, line, res_id, quantity, stock_level
    FROM (SELECT turn, generate_subscripts(res_ids, 1) AS line,
                 unnest(res_ids) AS res_id, unnest(quantities) AS quantity
          FROM calls WHERE well_formed)
    JOIN stock_resources USING (res_id)
), risks AS MATERIALIZED (
    SELECT turn, list({'line': line, 'quantity': quantity, 'opening': opening, 'moves': moves}
                      ORDER BY line) AS risky,
           row_number() OVER (ORDER BY turn) AS step
    FROM (SELECT l.turn, l.line, l.quantity, l.stock_level AS opening,
                 list({'turn': e.turn, 'quantity': e.quantity}) AS moves
          FROM lines l JOIN lines e ON e.res_id = l.res_id AND (e.turn, e.line) <= (l.turn, l.line)
          WHERE l.quantity IS NULL OR l.quantity < 0
          GROUP BY ALL)
    GROUP BY turn
), replay AS (
    SELECT 0::BIGINT AS step, 0::BIGINT AS turn, []::BIGINT[] AS failed, NULL::BIGINT AS bad_line
    UNION ALL
    SELECT step, turn, if(first_bad IS NULL, failed, list_append(failed, turn)), first_bad
    FROM (
        SELECT n.step, n.turn, failed, [
                   it.line FOR it IN risky IF it.quantity IS NULL OR it.opening + list_sum(
                       [m.quantity FOR m IN it.moves IF NOT list_contains(failed, m.turn)]) < 0
               ][1] AS first_bad
        FROM replay r JOIN risks n ON n.step = r.step + 1
    )
)
SELECT seq,
       CASE WHEN NOT well_formed THEN 'BAD_LISTS' WHEN bad_line IS NULL THEN 'BOOKED'
            WHEN quantities[bad_line] IS NULL THEN 'NULL_QUANTITY' ELSE 'OVERDRAWN' END AS outcome,
       bad_line::INT AS failed_position,
       count(line) FILTER (bad_line IS NULL) AS lines_booked,
       coalesce(sum(quantity) FILTER (bad_line IS NULL), 0)::DECIMAL(20, 2) AS quantity_booked
FROM calls LEFT JOIN replay USING (turn) LEFT JOIN lines USING (turn)
GROUP BY seq, well_formed, bad_line, quantities
