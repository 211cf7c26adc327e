WITH events AS (
    SELECT event_id, client_id, name, email, event_timestamp, min(processed_at) AS processed_at, source_topic,
           make_timestamp(min(epoch_us(processed_at))) AS utc, count(*) AS copies
    FROM client_history
    GROUP BY ALL
)
SELECT * EXCLUDE (utc, copies), strftime(utc, '%Y') AS year, strftime(utc, '%m') AS month, strftime(utc, '%d') AS day, copies
FROM events
