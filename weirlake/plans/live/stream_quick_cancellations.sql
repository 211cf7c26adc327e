-- uses: logged_events
SELECT DISTINCT sale_id, c.event_id AS create_event_id, c.client_id, c.price, c.timestamp AS created_at,
       d.event_id AS delete_event_id, d.reason, d.timestamp AS cancelled_at
FROM logged_events c JOIN logged_events d USING (sale_id)
WHERE c.event_type = 'CREATE' AND d.event_type = 'DELETE'
  AND d.timestamp BETWEEN c.timestamp AND c.timestamp + INTERVAL 24 HOUR
