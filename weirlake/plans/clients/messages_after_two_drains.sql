-- uses: exported_messages
SELECT source_topic, partition_no, log_offset, key, value, kafka_timestamp FROM exported_messages
