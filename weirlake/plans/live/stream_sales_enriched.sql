-- uses: sale_log_events
SELECT partition_no, log_offset, e.event_id, sale_id, e.client_id, price, timestamp,
       c.client_id IS NOT NULL AS client_known, name AS client_name, email AS client_email
FROM sale_log_events e LEFT JOIN client_snapshot c USING (client_id)
WHERE event_type = 'CREATE'
