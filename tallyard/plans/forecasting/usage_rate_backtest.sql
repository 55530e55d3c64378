-- The errors of the per-draw and the per-day rate at each monthly cutoff.
WITH cutoffs AS (
    SELECT make_date(2025, unnest(range(2, 13)), 1) AS cutoff
), tested AS (
    SELECT cutoff, res_id,
           count(*) FILTER (date_used < cutoff) AS draws,
           sum(quantity_used) FILTER (date_used < cutoff) AS past,
           coalesce(sum(quantity_used) FILTER (date_used >= cutoff), 0) AS actual
    FROM usage_log
    JOIN stock_resources USING (res_id)
    JOIN cutoffs ON date_used >= cutoff - 30 AND date_used < cutoff + 30
    GROUP BY ALL HAVING draws > 0
)
SELECT cutoff, count(*) AS resources_tested,
       avg(abs(30 * past::DOUBLE / draws - actual)) AS per_row_error,
       avg(abs(past - actual))::DOUBLE AS per_day_error,
       count(*) FILTER (30 * past < actual * draws) AS per_row_too_low
FROM tested
GROUP BY cutoff
