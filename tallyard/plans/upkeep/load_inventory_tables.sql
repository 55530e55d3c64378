-- How many rows of each stock table keep all its rules.
WITH good_suppliers AS (
    SELECT supplier_id FROM suppliers
    WHERE length(name) BETWEEN 1 AND 50 AND length(contact) BETWEEN 1 AND 50
), good_resources AS (
    SELECT min(res_id) AS res_id
    FROM stock_resources JOIN good_suppliers USING (supplier_id)
    WHERE length(name) BETWEEN 1 AND 50 AND stock_level >= 0 AND threshold > 0
    GROUP BY name
), counts (table_name, rows_read, rows_loaded) AS (
    SELECT 'suppliers', (SELECT count(*) FROM suppliers), count(*) FROM good_suppliers
    UNION ALL
    SELECT 'stock_resources', (SELECT count(*) FROM stock_resources), count(*) FROM good_resources
    UNION ALL
    SELECT 'usage_log', (SELECT count(*) FROM usage_log), count(*)
    FROM usage_log JOIN good_resources USING (res_id) WHERE quantity_used > 0
    UNION ALL
    SELECT 'reorders', (SELECT count(*) FROM reorders), count(*)
    FROM reorders JOIN good_resources USING (res_id)
    WHERE quantity > 0 AND status IN ('Pending', 'Approved', 'Ordered', 'Delivered', 'Cancelled')
)
SELECT *, rows_read - rows_loaded AS rows_quarantined FROM counts
