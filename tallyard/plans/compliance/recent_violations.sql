-- The three violations with the highest ids.
SELECT violation_id, restriction_type,
       upper(strftime(violation_date, '%d-%b %H:%M')) AS violation_time
FROM security_violations
ORDER BY violation_id DESC LIMIT 3
