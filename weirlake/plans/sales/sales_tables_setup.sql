WITH layouts (table_name, names, row_count) AS (
    SELECT 'sales_raw', ['event_id', 'sale_id', 'event_type', 'payload', 'timestamp', 'year', 'month', 'day'], 0
    UNION ALL
    SELECT 'sales_trusted', ['event_id', 'sale_id', 'client_id', 'price', 'items', 'changed_field', 'new_value', 'reason',
                             'event_type', 'timestamp', 'year', 'month', 'day'], count(*)
    FROM sale_history
)
SELECT table_name, column_name, list_position(names, column_name) AS ordinal,
       CASE WHEN column_name IN ('sale_id', 'client_id') THEN 'bigint'
            WHEN column_name IN ('items', 'year', 'month', 'day') THEN 'int'
            WHEN column_name = 'price' THEN 'double'
            WHEN column_name = 'timestamp' THEN 'timestamp_ntz'
            ELSE 'string' END AS data_type,
       column_name IN ('year', 'month', 'day') AS is_partition,
       row_count
FROM (SELECT *, unnest(names) AS column_name FROM layouts)
