-- Each threshold beside the reorder point from 90 days of demand and real lead times.
WITH daily AS (
    SELECT res_id, date_used::DATE AS day, sum(quantity_used) AS demand
    FROM usage_log WHERE quantity_used > 0 GROUP BY ALL
), grid AS (
    SELECT res_id, threshold, DATE '2025-10-02' + unnest(range(90))::INT AS day FROM stock_resources
), demand AS (
    SELECT res_id, threshold,
           avg(coalesce(demand, 0))::DOUBLE AS daily_mean,
           stddev_pop(coalesce(demand, 0)) AS daily_stddev
    FROM grid LEFT JOIN daily USING (res_id, day) GROUP BY ALL
), lead_times AS (
    SELECT res_id, avg((epoch_us(actual_delivery) - epoch_us(order_date)) / 86400e6) AS mean_lead
    FROM reorders WHERE status = 'Delivered' AND actual_delivery >= order_date GROUP BY res_id
)
SELECT res_id, threshold, daily_mean, daily_stddev,
       coalesce(mean_lead, 7) AS lead_days,
       daily_mean * lead_days + 1.65 * daily_stddev * sqrt(lead_days) AS reorder_point,
       threshold / nullif(reorder_point, 0) AS threshold_cover
FROM demand LEFT JOIN lead_times USING (res_id)
