-- The number of rows in each stock table.
SELECT table_name, record_count, upper(table_name) || ': ' || record_count AS count_summary
FROM (VALUES ('Reorders', (SELECT count(*) FROM reorders)),
             ('Resources', (SELECT count(*) FROM stock_resources)),
             ('Suppliers', (SELECT count(*) FROM suppliers)),
             ('Usage Log', (SELECT count(*) FROM usage_log))) AS counts (table_name, record_count)
ORDER BY table_name
