-- Usage rows beside their last audit entry, where the two disagree.
WITH entries AS (
    SELECT record_id, audit_id, operation_type = 'DELETE' AS deleted,
           try_cast(regexp_extract(string_split(new_values, '"quantity_used":')[2], '^-?\d*\.?\d+')
                    AS DECIMAL(10, 2)) AS audited_quantity
    FROM audit_log
    WHERE table_name = 'USAGE_LOG' AND status = 'SUCCESS' AND record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY operation_date DESC, audit_id DESC) = 1
)
SELECT coalesce(e.record_id, log_id::VARCHAR) AS record_id,
       CASE WHEN audit_id IS NULL AND date_used >= TIMESTAMP '2025-12-01' THEN 'UNAUDITED'
            WHEN log_id IS NULL AND NOT deleted THEN 'VANISHED'
            WHEN log_id IS NOT NULL AND deleted THEN 'RESTORED'
            WHEN log_id IS NOT NULL AND NOT deleted
                 AND audited_quantity IS DISTINCT FROM quantity_used THEN 'ALTERED' END AS finding,
       audit_id, audited_quantity, quantity_used
FROM usage_log FULL JOIN entries e ON e.record_id = log_id::VARCHAR
WHERE finding IS NOT NULL
