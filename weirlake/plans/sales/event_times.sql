-- uses: sale_log_events
SELECT topic, partition_no, log_offset, epoch_seconds, timestamp FROM sale_log_events
