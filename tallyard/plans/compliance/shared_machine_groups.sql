-- Users under the smallest name that a chain of shared machines reaches.
WITH RECURSIVE logins AS (
    SELECT DISTINCT user_name, machine_name FROM audit_log WHERE machine_name <> ''
), users AS (
    SELECT user_name, count(*) FILTER (status = 'DENIED') AS denials FROM audit_log GROUP BY ALL
), reach (user_name, reached) AS (
    SELECT user_name, user_name FROM users
    UNION
    SELECT r.user_name, b.user_name
    FROM reach r JOIN logins a ON a.user_name = r.reached JOIN logins b USING (machine_name)
), grouped AS (
    SELECT user_name, min(reached) AS group_id FROM reach GROUP BY ALL
)
SELECT user_name, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_users,
       (sum(denials) OVER (PARTITION BY group_id))::BIGINT AS group_denials
FROM grouped JOIN users USING (user_name)
