-- uses: exported_messages
SELECT source_topic, partition_no, log_offset, client_id, client_id IS NOT NULL AS passes FROM exported_messages
