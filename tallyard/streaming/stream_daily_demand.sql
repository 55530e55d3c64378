-- The stock requested per day and resource.
SELECT ts::DATE AS request_day, res_id, count(*) AS requests,
       sum(quantity_used)::DECIMAL(20, 2) AS quantity, max(quantity_used) AS largest_request
FROM (SELECT DISTINCT * FROM usage_requests)
WHERE res_id IS NOT NULL AND quantity_used > 0
GROUP BY ALL
