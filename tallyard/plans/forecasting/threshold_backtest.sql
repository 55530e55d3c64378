-- Each resource's draws one at a time under seven thresholds, and the lowest that serves 98%.
-- Quantities and prices are hundredths until the last step.
WITH RECURSIVE draws AS MATERIALIZED (
    SELECT res_id, date_used, (quantity_used * 100)::BIGINT AS asked,
           row_number() OVER (PARTITION BY res_id ORDER BY date_used, log_id) AS turn
    FROM usage_log WHERE quantity_used > 0
), trials AS (
    SELECT res_id, trial, ((threshold * 100)::BIGINT * trial + 50) // 100 AS floor_level,
           if(lead_weeks IS NULL, 7, 7 * least(greatest(lead_weeks, 0), 520)) AS lead_days,
           (if(unit_price > 0, unit_price, NULL) * 100)::BIGINT AS price,
           ((min_order_value * 10000)::BIGINT + price - 1) // price AS smallest
    FROM (SELECT *, unnest([10, 25, 50, 100, 200, 400, 800]) AS trial FROM stock_resources)
    LEFT JOIN supplier_terms USING (supplier_id)
    WHERE threshold > 0
), replay AS (
    SELECT res_id, trial, floor_level, lead_days, smallest, 0::BIGINT AS turn,
           2 * floor_level AS stock, []::STRUCT(drawn TIMESTAMP, used BIGINT)[] AS recent,
           NULL::TIMESTAMP AS due, 0::BIGINT AS ordered, false AS raises, 0::BIGINT AS served,
           0::BIGINT AS unserved
    FROM trials
    UNION ALL
    SELECT res_id, trial, floor_level, lead_days, smallest, turn, left_over, kept,
           CASE WHEN orders THEN date_used + to_days(lead_days) WHEN waits THEN due END,
           if(orders, size, ordered), orders, if(accepts, asked, 0), if(accepts, 0, asked)
    FROM (
        SELECT *, coalesce(list_sum([it.used FOR it IN kept]), 0) AS used,
               greatest((30 + lead_days) * used // greatest(len(kept), 1), 2 * floor_level) AS need,
               greatest(if(need < 50, 2 * floor_level, (need + 50) // 100 * 100), smallest) AS size,
               left_over < floor_level AND NOT waits AND size <= 9999999999 AS orders
        FROM (
            SELECT *, [it FOR it IN seen IF it.drawn >= date_used - INTERVAL 30 DAY] AS kept
            FROM (
                SELECT d.*, trial, floor_level, lead_days, smallest, due, ordered,
                       coalesce(due > date_used, false) AS waits,
                       stock + if(due <= date_used, ordered, 0) AS held, asked <= held AS accepts,
                       held - if(accepts, asked, 0) AS left_over,
                       {'drawn': date_used, 'used': asked} AS draw,
                       if(accepts, list_append(recent, draw), recent) AS seen
                FROM replay r JOIN draws d ON d.res_id = r.res_id AND d.turn = r.turn + 1
            )
        )
    )
), totals AS (
    SELECT res_id, lead_days, trial, (floor_level * 0.01)::DECIMAL(20, 2) AS tried,
           count(*) FILTER (raises) AS raised, sum(served) / sum(served + unserved) AS share,
           100 * sum(served) >= 98 * sum(served + unserved) AS meets,
           (if(meets, 0, sum(unserved)), trial) AS rank
    FROM replay WHERE turn > 0
    GROUP BY res_id, lead_days, trial, floor_level
)
SELECT res_id, lead_days, max(tried) FILTER (trial = 100) AS threshold,
       max(raised) FILTER (trial = 100) AS orders, max(share) FILTER (trial = 100) AS fill_rate,
       min_by(tried, rank) AS best_threshold, min_by(raised, rank) AS best_orders,
       min_by(share, rank) AS best_fill_rate, bool_or(meets) AS meets_target
FROM totals
GROUP BY res_id, lead_days
