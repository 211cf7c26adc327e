SELECT event_id, sale_id,
       CASE event_action WHEN 'create' THEN client_id END AS client_id,
       CASE event_action WHEN 'create' THEN price END AS price,
       CASE event_action WHEN 'create' THEN items END AS items,
       CASE event_action WHEN 'update' THEN changed_field END AS changed_field,
       CASE event_action WHEN 'update' THEN new_value::VARCHAR END AS new_value,
       CASE event_action WHEN 'delete' THEN reason END AS reason,
       upper(event_action) AS event_type,
       epoch_ms(trunc(epoch_us(occurred_at) / 1e6 * 1000)::BIGINT) AS timestamp,
       year(timestamp)::INTEGER AS year, month(timestamp)::INTEGER AS month, day(timestamp)::INTEGER AS day
FROM sale_outbox
WHERE event_action IN ('create', 'update', 'delete')
