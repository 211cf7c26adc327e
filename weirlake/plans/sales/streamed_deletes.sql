-- uses: sale_log_events
SELECT event_id, sale_id, reason, epoch_seconds FROM sale_log_events WHERE event_type = 'DELETE'
