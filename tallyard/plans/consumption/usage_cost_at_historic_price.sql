-- Monthly cost at the latest audited price, else at the present one.
WITH audited AS (
    SELECT record_id, operation_date, audit_id,
           try_cast(regexp_extract(string_split(new_values, '"unit_price":')[2], '^-?\d*\.?\d+')
                    AS DECIMAL(10, 2)) AS price
    FROM audit_log
    WHERE table_name = 'RESOURCES' AND operation_type = 'UPDATE' AND status = 'SUCCESS'
), points AS (
    SELECT record_id, operation_date, arg_max(price, audit_id) AS price
    FROM audited WHERE price IS NOT NULL GROUP BY ALL
)
SELECT res_id, date_trunc('month', date_used)::DATE AS month_start,
       count(*) AS usage_rows,
       count(*) - count(price) AS fallback_rows,
       sum(quantity_used::DECIMAL(20, 2) * coalesce(price, unit_price, 0))::DECIMAL(38, 4) AS cost
FROM usage_log JOIN stock_resources USING (res_id)
ASOF LEFT JOIN points ON res_id::VARCHAR = record_id AND date_used >= operation_date
GROUP BY ALL
