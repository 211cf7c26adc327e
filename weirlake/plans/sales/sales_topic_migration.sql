-- uses: inspected_sale_messages
WITH identified AS (
    SELECT *, CASE json_type(body, 'event_id') WHEN 'VARCHAR' THEN body ->> 'event_id' END AS sent_id,
           sent_id IS NOT NULL AND invalid_reason IS NULL AND (body ->> 'sale_id') IS NOT NULL AS usable
    FROM inspected_sale_messages
)
SELECT partition_no, log_offset,
       CASE WHEN usable THEN sent_id END AS event_id,
       CASE WHEN usable THEN (body ->> 'sale_id')::BIGINT END AS sale_id,
       CASE WHEN NOT usable THEN 'unusable'
            WHEN sent_id IN (SELECT sent_id FROM identified WHERE topic = 'sales.delete.v1') THEN 'already_there'
            WHEN row_number() OVER (PARTITION BY usable, sent_id ORDER BY timestamp, partition_no, log_offset) > 1
                THEN 'repeated'
            ELSE 'moved' END AS outcome
FROM identified
WHERE topic = 'sales.cancel.v1'
