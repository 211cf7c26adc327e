-- uses: sale_log_events
SELECT partition_no, log_offset, event_id, sale_id, client_id, price, items, epoch_seconds
FROM sale_log_events
WHERE event_type = 'CREATE'
QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY log_offset) <= 10
