-- uses: exported_messages
SELECT * EXCLUDE (partition_no, log_offset),
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS ingest_ts, '2024' AS year, '02' AS month, '01' AS day
FROM exported_messages
