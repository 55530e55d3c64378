-- The two verdict texts for each request, against stored stock.
WITH checked AS (
    SELECT seq, res_id, quantity_used, name,
           regexp_replace(rtrim(rtrim(stock_level::VARCHAR, '0'), '.'), '^(-?)0\.', '\1.') AS stock,
           CASE WHEN stock_level IS NULL THEN 1
                WHEN quantity_used > stock_level THEN 2
                WHEN stock_level - quantity_used < threshold THEN 3
                ELSE 4 END AS verdict
    FROM (SELECT DISTINCT * FROM usage_requests) LEFT JOIN stock_resources USING (res_id)
)
SELECT seq, res_id, quantity_used AS quantity_needed,
       ['ERROR: Resource not found',
        'INSUFFICIENT_STOCK: Only ' || stock || ' available for ' || name,
        'WARNING: Stock will drop below threshold after this usage',
        'SUFFICIENT_STOCK: ' || stock || ' available'][verdict] AS message,
       ['ERROR: RESOURCE NOT FOUND',
        'INSUFFICIENT_STOCK: Only ' || stock,
        'WARNING: Stock will drop below threshold',
        'SUFFICIENT_STOCK'][verdict] AS brief_message
FROM checked
