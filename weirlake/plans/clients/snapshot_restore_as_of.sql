SELECT event_id, client_id, name, email, event_timestamp, processed_at, source_topic,
       strftime(utc, '%Y') AS year, strftime(utc, '%m') AS month, strftime(utc, '%d') AS day
FROM (SELECT *, make_timestamp(epoch_us(processed_at)) AS utc FROM client_history)
WHERE utc <= TIMESTAMP '2023-11-15'
QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY processed_at DESC, event_timestamp DESC, event_id DESC, name DESC, email DESC, source_topic DESC) = 1
