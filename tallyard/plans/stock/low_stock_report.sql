-- Resources under 80% of their threshold. Amounts are in hundredths, so every division is exact.
WITH draws AS (
    SELECT res_id, (quantity_used * 100)::HUGEINT AS used,
           date_used <= TIMESTAMP '2025-12-16' AS is_earlier,
           date_used >= TIMESTAMP '2025-12-16' AS is_recent
    FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-01'
), sums AS (
    SELECT res_id, count(*) AS all_draws, sum(used) AS all_used,
           count(*) FILTER (is_earlier) AS earlier_draws,
           sum(used) FILTER (is_earlier) AS earlier_used,
           greatest(count(*) FILTER (is_recent), 1) AS recent_draws,
           coalesce(sum(used) FILTER (is_recent), 0) AS recent_used
    FROM draws GROUP BY res_id
), low AS (
    SELECT r.*, s.name AS supplier_name,
           CASE WHEN all_used > 0
                THEN (stock_level * 100)::HUGEINT * all_draws // all_used END::BIGINT AS days_left,
           CASE WHEN earlier_used > 0 THEN earlier_used * recent_draws END AS base,
           recent_used * earlier_draws - base AS change,
           (stock_level * 100)::HUGEINT * 1000000000000000000000000
               // nullif((threshold * 100)::HUGEINT, 0) AS depletion
    FROM stock_resources r LEFT JOIN suppliers s USING (supplier_id) LEFT JOIN sums USING (res_id)
    WHERE stock_level < 0.8 * threshold
)
SELECT row_number() OVER (ORDER BY depletion NULLS LAST, res_id) AS position,
       res_id, name, category, stock_level, threshold, supplier_name,
       days_left AS days_until_stockout,
       CASE WHEN base IS NULL THEN 'INSUFFICIENT_DATA'
            WHEN 10 * change > base THEN 'INCREASING'
            WHEN 10 * change < -base THEN 'DECREASING'
            ELSE 'STABLE' END AS trend,
       (((2000 * change + sign(change) * base) // (2 * base))::BIGINT * 0.1)::DECIMAL(24, 1)
           AS trend_pct,
       CASE WHEN days_left < 7 THEN 'ACTION REQUIRED: Urgent reorder needed!'
            WHEN days_left < 14 THEN 'ACTION: Schedule reorder soon' END AS action
FROM low
ORDER BY position
