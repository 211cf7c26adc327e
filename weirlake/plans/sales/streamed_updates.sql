-- uses: sale_log_events
SELECT event_id, sale_id, changed_field, new_value, epoch_seconds FROM sale_log_events WHERE event_type = 'UPDATE'
