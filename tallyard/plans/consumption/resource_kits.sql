-- Pairs and triples in at least five baskets, by plain enumeration.
WITH members AS (
    SELECT DISTINCT operator_id, date_used::DATE AS day, res_id
    FROM usage_log WHERE quantity_used > 0 AND operator_id <> ''
), pairs AS (
    SELECT operator_id, day, a.res_id AS res_a, b.res_id AS res_b
    FROM members a JOIN members b USING (operator_id, day) WHERE a.res_id < b.res_id
), kits AS (
    SELECT res_a, res_b, NULL::BIGINT AS res_c FROM pairs
    UNION ALL
    SELECT res_a, res_b, res_id FROM pairs JOIN members USING (operator_id, day) WHERE res_b < res_id
)
SELECT res_a, res_b, res_c, count(*) AS baskets FROM kits GROUP BY ALL HAVING baskets >= 5
