SELECT *, CASE WHEN coalesce(event_id, '') = '' THEN 'invalid_event_id'
               WHEN sale_id IS NULL THEN 'invalid_sale_id'
               WHEN timestamp IS NULL THEN 'invalid_timestamp'
               WHEN event_type = 'CREATE' AND client_id IS NULL THEN 'invalid_client_id'
               WHEN event_type = 'CREATE' AND coalesce(price, 0) <= 0 THEN 'invalid_price'
               WHEN event_type = 'CREATE' AND coalesce(items, 0) < 1 THEN 'invalid_items'
               WHEN event_type = 'UPDATE' AND (changed_field IS NULL OR new_value IS NULL) THEN 'invalid_change'
          END AS invalid_reason
FROM sale_history
WHERE invalid_reason IS NOT NULL
