-- Orders, lead times and punctuality per supplier.
WITH supplied AS (
    SELECT supplier_id, order_id, status,
           CASE WHEN status = 'Delivered' AND actual_delivery >= order_date
                THEN (epoch_us(actual_delivery) - epoch_us(order_date)) / 86400e6 END AS lead_days,
           (actual_delivery::DATE <= expected_delivery::DATE)::INT AS on_time
    FROM reorders JOIN stock_resources USING (res_id)
)
SELECT supplier_id, name,
       count(order_id) AS order_count,
       count(*) FILTER (status = 'Cancelled') AS cancelled,
       count(lead_days) AS deliveries,
       avg(lead_days) AS mean_lead_days,
       median(lead_days) AS median_lead_days,
       avg(on_time) FILTER (lead_days IS NOT NULL) AS on_time_share
FROM suppliers LEFT JOIN supplied USING (supplier_id)
GROUP BY ALL
