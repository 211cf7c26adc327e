-- uses: sale_log_events
SELECT topic, partition_no, log_offset, event_id, timestamp AS event_time,
       max(timestamp) OVER earlier AS high_mark,
       epoch_ms(high_mark) - epoch_ms(timestamp) AS behind_ms
FROM sale_log_events
WINDOW earlier AS (PARTITION BY topic, partition_no ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_ms > 3600000
