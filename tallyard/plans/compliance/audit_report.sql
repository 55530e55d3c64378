-- The week's operations and their success rate.
WITH counts AS (
    SELECT count(*) AS total_operations,
           sum(if(status = 'SUCCESS', 1, 0))::BIGINT AS successful,
           sum(if(status = 'DENIED', 1, 0))::BIGINT AS denied,
           ((2000 * successful + total_operations) // (2 * total_operations) * 0.1)::VARCHAR AS pct
    FROM audit_log WHERE operation_date >= TIMESTAMP '2025-12-24'
)
SELECT * EXCLUDE (pct),
       coalesce(regexp_replace(rtrim(rtrim(pct, '0'), '.'), '^0\.', '.') || '%', 'N/A') AS success_rate
FROM counts
