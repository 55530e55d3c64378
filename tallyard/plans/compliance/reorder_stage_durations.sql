-- The hours that orders waited before each kind of status move.
WITH entries AS (
    SELECT unnest(regexp_extract(error_message, '^Reorder ID \d+ status changed from (\w+) to (\w+)$',
                                 ['from_status', 'to_status'])),
           (epoch_us(operation_date) - epoch_us(lag(operation_date) OVER history)) / 3600e6 AS waited
    FROM audit_log
    WHERE table_name = 'REORDERS' AND status = 'SUCCESS' AND record_id IS NOT NULL
    WINDOW history AS (PARTITION BY record_id ORDER BY operation_date, audit_id)
)
SELECT from_status, to_status, count(*) AS moves, count(waited) AS timed_moves,
       avg(waited) AS mean_hours, median(waited) AS median_hours, max(waited) AS max_hours
FROM entries
WHERE from_status IN ('Pending', 'Approved', 'Ordered', 'Delivered', 'Cancelled')
  AND to_status IN ('Pending', 'Approved', 'Ordered', 'Delivered', 'Cancelled')
GROUP BY ALL
