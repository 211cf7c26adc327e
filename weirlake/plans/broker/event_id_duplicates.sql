-- uses: log_messages
SELECT log_name, body ->> 'event_id' AS event_id,
       count(*) AS messages,
       count(DISTINCT (topic, value)) AS variants,
       if(variants = 1, 'redelivered', 'conflicting') AS kind,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen
FROM log_messages
WHERE subscribed AND json_type(body, 'event_id') = 'VARCHAR'
GROUP BY 1, 2
HAVING count(*) > 1
