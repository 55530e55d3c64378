-- Stock value, shortages, value on order and turnover per category.
WITH used AS (
    SELECT res_id, sum(quantity_used) AS used FROM usage_log
    WHERE date_used >= TIMESTAMP '2025-01-01' AND date_used < TIMESTAMP '2025-12-31'
    GROUP BY res_id
), on_order AS (
    SELECT res_id, sum(quantity) AS on_order FROM reorders
    WHERE status IN ('Pending', 'Approved', 'Ordered') GROUP BY res_id
)
SELECT coalesce(nullif(upper(trim(category, ' ')), ''), 'UNKNOWN') AS category,
       count(*) AS resource_count,
       count(*) FILTER (stock_level < threshold) AS below_threshold,
       count(*) FILTER (stock_level <= 0) AS out_of_stock,
       coalesce(sum(stock_level::DECIMAL(20, 2) * unit_price), 0)::DECIMAL(38, 4) AS stock_value,
       coalesce(sum(on_order * unit_price), 0)::DECIMAL(38, 4) AS on_order_value,
       coalesce(sum(used * unit_price), 0)::DECIMAL(38, 4) AS used_value,
       CASE WHEN stock_value > 0 THEN used_value::DOUBLE / stock_value::DOUBLE END AS turnover
FROM stock_resources LEFT JOIN used USING (res_id) LEFT JOIN on_order USING (res_id)
GROUP BY 1
