-- uses: exported_messages
WITH erased AS (
    SELECT DISTINCT client_id, true AS is_erased FROM exported_messages WHERE source_topic = 'clients.delete.v1'
), stored AS (
    SELECT 'client_snapshot' AS table_name, client_id FROM client_snapshot
    UNION ALL SELECT 'client_history', client_id FROM client_history
    UNION ALL SELECT 'client_rejects', client_id FROM client_rejects
    UNION ALL SELECT 'sale_history', client_id FROM sale_history
)
SELECT table_name, count(*) AS rows_before, count(is_erased) AS rows_affected,
       rows_before - if(table_name = 'sale_history', 0, rows_affected) AS rows_after,
       count(DISTINCT client_id) FILTER (is_erased IS NULL) AS clients_after
FROM stored LEFT JOIN erased USING (client_id)
GROUP BY table_name
