-- uses: sales_stream_to_lake
SELECT unnest(['sales_raw', 'sales_trusted']) AS table_name, event_type, year, month, day,
       count(*) AS row_count, count(DISTINCT event_id) AS event_count
FROM sales_stream_to_lake
GROUP BY event_type, year, month, day
