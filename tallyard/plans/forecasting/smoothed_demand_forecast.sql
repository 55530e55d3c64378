-- Exponential smoothing of 52 weeks, week by week, under each of nine weights.
WITH RECURSIVE weekly AS (
    SELECT res_id, (date_used::DATE - DATE '2025-01-01') // 7 + 1 AS week,
           sum(quantity_used)::DOUBLE AS demand
    FROM usage_log WHERE quantity_used > 0 AND date_used >= TIMESTAMP '2025-01-01' GROUP BY ALL
), fits (res_id, tenths, week, level, squares) AS (
    SELECT r.res_id, unnest(range(1, 10)), 1, coalesce(demand, 0), 0::DOUBLE
    FROM stock_resources r LEFT JOIN weekly w ON w.res_id = r.res_id AND w.week = 1
    UNION ALL
    SELECT f.res_id, tenths, f.week + 1,
           level + tenths / 10 * (coalesce(demand, 0) - level),
           squares + (coalesce(demand, 0) - level) ** 2
    FROM fits f LEFT JOIN weekly w ON w.res_id = f.res_id AND w.week = f.week + 1
    WHERE f.week < 52
), best AS (
    SELECT * FROM fits WHERE week = 52
    QUALIFY squares <= min(squares) OVER (PARTITION BY res_id) * (1 + 1e-9)
)
SELECT res_id, (min(tenths) * 0.1)::DECIMAL(2, 1) AS alpha,
       arg_min(level, tenths) AS forecast,
       sqrt(arg_min(squares, tenths) / 51) AS rmse
FROM best
GROUP BY res_id
