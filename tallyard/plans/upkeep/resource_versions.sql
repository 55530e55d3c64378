-- The stretches in which each resource's details stayed the same.
WITH states AS (
    SELECT res_id, NULL::TIMESTAMP AS ts, true AS present, name, threshold, supplier_id, unit_price
    FROM stock_resources
    UNION ALL
    SELECT res_id, ts, op <> 'DELETE', new_row.name, new_row.threshold, new_row.supplier_id,
           new_row.unit_price
    FROM row_changes
    WHERE table_name = 'RESOURCES' AND op IN ('INSERT', 'UPDATE', 'DELETE')
      AND isodow(ts) > 5 AND ts::DATE NOT IN (SELECT holiday_date FROM holidays)
    QUALIFY row_number() OVER (PARTITION BY res_id, ts ORDER BY seq DESC) = 1
), starts AS (
    SELECT *, if(present, json_array(name, threshold, supplier_id, unit_price)::VARCHAR, '') AS state
    FROM states
    QUALIFY state <> lag(state, 1, '') OVER (PARTITION BY res_id ORDER BY ts NULLS FIRST)
)
SELECT res_id, count(*) FILTER (present) OVER history AS version_no,
       name, threshold, supplier_id, unit_price, ts AS valid_from, lead(ts) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY res_id ORDER BY ts NULLS FIRST)
QUALIFY present
