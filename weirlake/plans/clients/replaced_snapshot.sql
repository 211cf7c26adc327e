SELECT *
FROM client_history
QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY processed_at DESC, event_timestamp DESC, event_id DESC, name DESC, email DESC, source_topic DESC) = 1
UNION ALL BY NAME
SELECT * EXCLUDE (year, month, day) FROM client_snapshot WHERE NOT EXISTS (FROM client_history)
