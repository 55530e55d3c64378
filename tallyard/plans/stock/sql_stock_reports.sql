-- Resources under 70% of their threshold, with November's use under their name.
WITH draws AS (
    SELECT res_id, (quantity_used * 100)::HUGEINT AS used,
           date_used <= TIMESTAMP '2025-12-16' AS is_earlier,
           date_used >= TIMESTAMP '2025-12-16' AS is_recent
    FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-01'
), sums AS (
    SELECT res_id, count(*) AS all_draws, sum(used) AS all_used,
           sum(used) FILTER (is_earlier) * greatest(count(*) FILTER (is_recent), 1) AS earlier,
           coalesce(sum(used) FILTER (is_recent), 0) * count(*) FILTER (is_earlier) AS recent
    FROM draws GROUP BY res_id
), november AS (
    SELECT name, sum(quantity_used)::DECIMAL(20, 2) AS month_used
    FROM usage_log JOIN stock_resources USING (res_id)
    WHERE year(date_used) = 2025 AND month(date_used) = 11
    GROUP BY name
)
SELECT row_number() OVER (
           ORDER BY (stock_level * 100)::HUGEINT * 1000000000000000000000000
                        // nullif((threshold * 100)::HUGEINT, 0) NULLS LAST, res_id) AS position,
       res_id, r.name, stock_level, threshold, s.name AS supplier_name,
       CASE WHEN all_used > 0 THEN (stock_level * 100)::HUGEINT * all_draws // all_used END::BIGINT
           AS days_until_stockout,
       CASE WHEN coalesce(earlier, 0) <= 0 THEN 'INSUFFICIENT_DATA'
            WHEN 10 * recent > 11 * earlier THEN 'INCREASING'
            WHEN 10 * recent < 9 * earlier THEN 'DECREASING'
            ELSE 'STABLE' END AS trend,
       month_used
FROM stock_resources r LEFT JOIN november USING (name)
LEFT JOIN suppliers s USING (supplier_id) LEFT JOIN sums USING (res_id)
WHERE stock_level < 0.7 * threshold
