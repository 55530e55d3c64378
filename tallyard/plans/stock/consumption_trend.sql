-- The mean draw in the two halves of the last 30 days, and the change between them.
WITH earlier AS (
    SELECT res_id, count(*) AS draws, (sum(quantity_used) * 100)::HUGEINT AS used
    FROM usage_log
    WHERE date_used BETWEEN TIMESTAMP '2025-12-01' AND TIMESTAMP '2025-12-16'
    GROUP BY res_id
), recent AS (
    SELECT res_id, count(*) AS draws, (sum(quantity_used) * 100)::HUGEINT AS used
    FROM usage_log WHERE date_used >= TIMESTAMP '2025-12-16' GROUP BY res_id
), compared AS (
    SELECT res_id,
           coalesce(e.used / 100 / e.draws, 0) AS earlier_avg,
           coalesce(r.used / 100 / r.draws, 0) AS recent_avg,
           CASE WHEN e.used > 0 THEN e.used * coalesce(r.draws, 1) END AS base,
           coalesce(r.used, 0) * e.draws - base AS change,
           (((2000 * change + sign(change) * base) // (2 * base))::BIGINT * 0.1)::VARCHAR AS pct
    FROM stock_resources LEFT JOIN earlier e USING (res_id) LEFT JOIN recent r USING (res_id)
)
SELECT res_id, earlier_avg, recent_avg,
       coalesce(
           CASE WHEN 10 * change > base THEN 'INCREASING'
                WHEN 10 * change < -base THEN 'DECREASING'
                ELSE 'STABLE' END
           || ' (' || regexp_replace(rtrim(rtrim(pct, '0'), '.'), '^(-?)0\.', '\1.') || '%)',
           'INSUFFICIENT_DATA') AS trend
FROM compared
