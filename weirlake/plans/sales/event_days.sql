-- uses: sale_log_events
SELECT topic, partition_no, log_offset, timestamp,
       year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month, day(timestamp)::INTEGER AS day
FROM sale_log_events
