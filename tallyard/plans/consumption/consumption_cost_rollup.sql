-- Consumption cost by month, department and category, with subtotals.
WITH draws AS (
    SELECT date_trunc('month', date_used)::DATE AS month_start,
           coalesce(nullif(upper(trim(department, ' ')), ''), 'UNKNOWN') AS department,
           coalesce(nullif(upper(trim(category, ' ')), ''), 'UNKNOWN') AS category,
           quantity_used::DECIMAL(20, 2) * unit_price AS cost
    FROM usage_log JOIN stock_resources USING (res_id)
)
SELECT CASE grouping(month_start, department, category)
            WHEN 0 THEN 'CATEGORY' WHEN 1 THEN 'DEPARTMENT' WHEN 3 THEN 'MONTH' ELSE 'TOTAL'
       END AS grain,
       month_start, department, category,
       count(*) AS usage_rows,
       count(*) - count(cost) AS unpriced_rows,
       coalesce(sum(cost), 0)::DECIMAL(38, 4) AS cost
FROM draws
GROUP BY ROLLUP (month_start, department, category)
