-- uses: replaced_snapshot
SELECT client_id,
       CASE WHEN s.client_id IS NULL THEN 'missing' WHEN e.client_id IS NULL THEN 'no_history' ELSE 'differs' END AS finding,
       s.event_id AS snapshot_event_id, s.processed_at AS snapshot_processed_at,
       e.event_id AS expected_event_id, e.processed_at AS expected_processed_at
FROM client_snapshot s FULL JOIN replaced_snapshot e USING (client_id)
WHERE s.event_id IS DISTINCT FROM e.event_id OR s.name IS DISTINCT FROM e.name OR s.email IS DISTINCT FROM e.email
