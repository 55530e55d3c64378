-- The usage log after each row's last valid change.
WITH deciding AS (
    SELECT * FROM row_changes
    WHERE table_name = 'USAGE_LOG' AND log_id IS NOT NULL
      AND (op = 'DELETE' OR op IN ('INSERT', 'UPDATE')
           AND new_row.date_used IS NOT NULL AND new_row.quantity_used > 0)
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT * FROM usage_log ANTI JOIN deciding USING (log_id)
UNION ALL
SELECT log_id, d.res_id, new_row.date_used, new_row.quantity_used, new_row.department,
       operator_id, equipment_used, notes
FROM deciding d LEFT JOIN usage_log USING (log_id) WHERE op <> 'DELETE'
