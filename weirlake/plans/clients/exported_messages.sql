-- uses: log_messages
SELECT topic AS source_topic, partition_no, log_offset, decode(key) AS key, text AS value, timestamp AS kafka_timestamp,
       body ->> 'event_id' AS event_id,
       CASE WHEN json_type(body, 'client_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'client_id' AS INTEGER)::BIGINT END AS client_id,
       body ->> 'name' AS name,
       body ->> 'email' AS email,
       CASE WHEN json_type(body, 'timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> 'timestamp')::DOUBLE END AS event_timestamp
FROM log_messages
WHERE log_name = 'client_log' AND subscribed
