-- uses: exported_messages
SELECT source_topic, key, value, kafka_timestamp FROM exported_messages
