-- The typed events of the subscribed sales topics, with their envelopes.
WITH messages AS MATERIALIZED (
    SELECT topic, partition_no, log_offset, timestamp AS broker_time, decode(value) AS body,
           upper(split_part(topic, '.', 2)) AS event_type
    FROM sale_log
    WHERE topic IN ('sales.create.v1', 'sales.update.v1', 'sales.delete.v1') AND value IS NOT NULL
)
SELECT topic, partition_no, log_offset, broker_time,
       coalesce(body ->> 'timestamp', body ->> 'raw_timestamp_sec')::DOUBLE AS epoch_seconds,
       body ->> 'event_id' AS event_id,
       (body ->> 'sale_id')::BIGINT AS sale_id,
       CASE event_type WHEN 'CREATE' THEN (body ->> 'client_id')::BIGINT END AS client_id,
       CASE event_type WHEN 'CREATE' THEN (body ->> 'price')::DOUBLE END AS price,
       CASE event_type WHEN 'CREATE' THEN (body ->> 'items')::INTEGER END AS items,
       CASE event_type WHEN 'UPDATE' THEN body ->> 'changed_field' END AS changed_field,
       CASE event_type WHEN 'UPDATE' THEN body ->> 'new_value' END AS new_value,
       CASE event_type WHEN 'DELETE' THEN body ->> 'reason' END AS reason,
       event_type,
       epoch_ms(trunc(epoch_seconds * 1000)::BIGINT) AS timestamp
FROM messages
