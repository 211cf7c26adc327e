-- uses: sale_log_events
WITH partitions AS (
    SELECT epoch_us(max(timestamp)) AS latest
    FROM sale_log
    WHERE topic IN ('sales.create.v1', 'sales.update.v1', 'sales.delete.v1')
    GROUP BY topic, partition_no
)
SELECT CASE WHEN deadline IS NULL OR arrival >= deadline OR epoch_us(timestamp) > arrival + 86400e6::BIGINT THEN 'late'
            WHEN clock >= deadline THEN 'closed' ELSE 'open' END AS status,
       hour_start, event_type, count(*) AS events,
       coalesce(sum(price), 0) AS revenue, coalesce(sum(items), 0)::BIGINT AS items, max(price) AS max_price
FROM (
    SELECT *, date_trunc('hour', timestamp) AS hour_start, epoch_us(hour_start + INTERVAL 2 HOUR) AS deadline,
           epoch_us(broker_time) AS arrival,
           (SELECT greatest(min(latest), max(latest) - 3600e6::BIGINT) FROM partitions) AS clock
    FROM sale_log_events
)
GROUP BY ALL
