-- uses: exported_messages
SELECT source_topic, partition_no, log_offset, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS processed_at,
       DATE '2024-02-01' AS ingestion_date, '2024' AS year, '02' AS month, '01' AS day
FROM exported_messages
