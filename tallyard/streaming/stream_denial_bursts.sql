-- Runs of three or more denials with gaps of at most 30 minutes.
WITH denials AS (
    SELECT DISTINCT seq, ts, user_name, res_id FROM row_changes
    WHERE table_name = 'RESOURCES' AND op IN ('INSERT', 'UPDATE', 'DELETE')
      AND (isodow(ts) <= 5 OR ts::DATE IN (SELECT holiday_date FROM holidays))
), gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_name ORDER BY ts) + INTERVAL 30 MINUTE AS breaks
    FROM denials
), bursts AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY user_name ORDER BY ts) AS burst FROM gaps
)
SELECT user_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS denials,
       count(DISTINCT res_id) AS resources_touched
FROM bursts
GROUP BY user_name, burst
HAVING count(*) >= 3
