-- uses: sale_log_events
SELECT * EXCLUDE (broker_time, epoch_seconds, event_type, timestamp), epoch_seconds FROM sale_log_events
