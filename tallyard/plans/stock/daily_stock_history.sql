-- Closing stock on each of the last 30 days, worked back from the snapshot.
WITH used AS (
    SELECT res_id, date_used::DATE AS stock_day, sum(quantity_used) AS amount
    FROM usage_log GROUP BY ALL
), delivered AS (
    SELECT res_id, actual_delivery::DATE AS stock_day, sum(quantity) AS amount
    FROM reorders WHERE status = 'Delivered' GROUP BY ALL
), grid AS (
    SELECT res_id, stock_level, threshold, DATE '2025-12-01' + unnest(range(30))::INT AS stock_day
    FROM stock_resources
), days AS (
    SELECT res_id, stock_day, threshold,
           coalesce(u.amount, 0)::DECIMAL(20, 2) AS used,
           coalesce(d.amount, 0)::DECIMAL(20, 2) AS delivered,
           (stock_level + coalesce(sum(u.amount) OVER later, 0)
               - coalesce(sum(d.amount) OVER later, 0))::DECIMAL(20, 2) AS closing_stock
    FROM grid
    LEFT JOIN used u USING (res_id, stock_day)
    LEFT JOIN delivered d USING (res_id, stock_day)
    WINDOW later AS (
        PARTITION BY res_id ORDER BY stock_day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
SELECT * EXCLUDE (threshold), closing_stock < threshold AS below_threshold FROM days
