-- uses: sale_log_events
SELECT event_id, sale_id, client_id, price, items, epoch_seconds FROM sale_log_events WHERE event_type = 'CREATE'
