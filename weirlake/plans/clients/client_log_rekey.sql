-- uses: exported_messages
SELECT source_topic AS topic, partition_no, log_offset, client_id::VARCHAR AS key,
       row_number() OVER (
           PARTITION BY client_id
           ORDER BY event_timestamp NULLS FIRST, kafka_timestamp, source_topic, partition_no, log_offset) AS sequence_no,
       sequence_no = count(*) OVER (PARTITION BY client_id) AS is_last
FROM exported_messages
WHERE client_id IS NOT NULL
