-- uses: log_messages
SELECT log_name, topic, partition_no,
       log_offset + 1 AS first_missing,
       lead(log_offset) OVER w - 1 AS last_missing,
       lead(log_offset) OVER w - log_offset - 1 AS missing,
       timestamp AS before_ts,
       lead(timestamp) OVER w AS after_ts
FROM log_messages
WINDOW w AS (PARTITION BY log_name, topic, partition_no ORDER BY log_offset)
QUALIFY missing > 0
