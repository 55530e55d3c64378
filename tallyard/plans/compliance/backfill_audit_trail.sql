-- An entry for each order and usage row that has no successful one, under the next ids.
WITH stored AS (
    SELECT 'REORDERS' AS table_name, order_id AS id, NULL AS new_values,
           concat('New reorder for resource ID ', res_id, ', quantity: ',
                  regexp_replace(rtrim(rtrim(quantity::VARCHAR, '0'), '.'), '^(-?)0\.', '\1.')
           ) AS error_message
    FROM reorders
    UNION ALL
    SELECT 'USAGE_LOG', log_id,
           '{"res_id":' || res_id || ',"date_used":' || strftime(date_used, '"%Y-%m-%d %H:%M:%S"')
               || ',"quantity_used":' || quantity_used
               || ',"department":' || coalesce(to_json(department), 'null') || '}',
           NULL
    FROM usage_log
)
SELECT (SELECT coalesce(max(audit_id), 0) FROM audit_log)
           + row_number() OVER (ORDER BY s.table_name, id) AS audit_id,
       s.table_name, 'INSERT' AS operation_type, TIMESTAMP '2025-12-31' AS operation_date,
       'BACKFILL' AS user_name, id::VARCHAR AS record_id, 'SUCCESS' AS status,
       s.new_values, s.error_message
FROM stored s
ANTI JOIN audit_log a
    ON a.status = 'SUCCESS' AND a.table_name = s.table_name AND a.record_id = id::VARCHAR
