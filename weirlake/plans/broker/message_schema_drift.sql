-- uses: log_messages
WITH present AS (
    SELECT topic, timestamp, body, unnest(json_keys(body)) AS field_name FROM log_messages
), seen AS (
    SELECT topic, timestamp, field_name,
           CASE json_type(body, field_name)
               WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
               WHEN 'DOUBLE' THEN if(regexp_full_match(body ->> field_name, '-?[0-9]+'), 'integer', 'number')
               ELSE lower(json_type(body, field_name)) END AS seen_type
    FROM present
    UNION ALL
    SELECT topic, timestamp, field_name, 'missing'
    FROM log_messages JOIN topic_fields USING (topic)
    WHERE NOT list_contains(json_keys(body), field_name)
)
SELECT topic, field_name, seen_type,
       CASE WHEN json_type IS NULL THEN 'undeclared'
            WHEN seen_type IN ('null', 'missing') THEN 'absent'
            WHEN seen_type = json_type OR (seen_type = 'integer' AND json_type = 'number') THEN 'ok'
            ELSE 'mistyped' END AS verdict,
       count(*) AS messages, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM seen LEFT JOIN topic_fields USING (topic, field_name)
GROUP BY ALL
