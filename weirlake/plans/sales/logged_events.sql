-- The sale log's events in the columns of the history.
-- uses: sale_log_events
SELECT * EXCLUDE (topic, partition_no, log_offset, broker_time, epoch_seconds) FROM sale_log_events
