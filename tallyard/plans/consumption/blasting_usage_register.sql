-- Explosives drawn per resource and day.
WITH draws AS (
    SELECT res_id, date_used::DATE AS usage_day, name, quantity_used, operator_id,
           coalesce(trim(operator_id, ' '), '') = '' AS unattributed
    FROM usage_log JOIN stock_resources USING (res_id)
    WHERE lower(trim(category, ' ')) = 'blasting'
)
SELECT res_id, usage_day, name, count(*) AS draws, sum(quantity_used)::DECIMAL(20, 2) AS quantity,
       count(DISTINCT operator_id) FILTER (NOT unattributed) AS operators,
       count(*) FILTER (unattributed) AS unattributed_draws,
       sum(if(unattributed, quantity_used, 0))::DECIMAL(20, 2) AS unattributed_quantity,
       usage_day IN (SELECT holiday_date FROM holidays) AS on_holiday
FROM draws
GROUP BY res_id, usage_day, name
