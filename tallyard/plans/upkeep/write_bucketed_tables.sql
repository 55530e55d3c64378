-- Each resource with the number and quantity of its orders and of its draws.
WITH ordered AS (
    SELECT res_id, count(*) AS orders,
           sum(quantity) FILTER (status IN ('Pending', 'Approved', 'Ordered')) AS on_order
    FROM reorders GROUP BY res_id
), drawn AS (
    SELECT res_id, count(*) AS draws, sum(quantity_used) AS used FROM usage_log GROUP BY res_id
)
SELECT res_id, name, stock_level,
       coalesce(orders, 0) AS orders, coalesce(on_order, 0)::DECIMAL(20, 2) AS on_order,
       coalesce(draws, 0) AS draws, coalesce(used, 0)::DECIMAL(20, 2) AS used
FROM stock_resources LEFT JOIN ordered USING (res_id) LEFT JOIN drawn USING (res_id)
