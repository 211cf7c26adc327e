-- uses: log_messages
WITH spans AS (
    SELECT log_name, min(timestamp) AS opened_at, max(timestamp) AS ends_at FROM log_messages GROUP BY log_name
), marks AS (
    SELECT log_name, topic, timestamp FROM log_messages WHERE subscribed
    UNION ALL
    SELECT log_name, replace(log_name, '_log', 's.') || unnest(['create', 'update', 'delete']) || '.v1', opened_at
    FROM spans
)
SELECT log_name, topic, timestamp AS silent_since,
       lead(timestamp) OVER (PARTITION BY log_name, topic ORDER BY timestamp) AS resumed_at,
       (epoch_ms(coalesce(resumed_at, ends_at)) - epoch_ms(silent_since)) / 3600000 AS hours
FROM marks JOIN spans USING (log_name)
QUALIFY hours > 0.5
