-- uses: sale_log_events
SELECT * EXCLUDE (inserted),
       year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month, day(timestamp)::INTEGER AS day, inserted
FROM (
    SELECT *, false AS inserted FROM sale_history
    UNION ALL
    SELECT * EXCLUDE (topic, partition_no, log_offset, broker_time, epoch_seconds), true
    FROM sale_log_events ANTI JOIN sale_history USING (event_id)
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, topic, partition_no, log_offset) = 1
)
