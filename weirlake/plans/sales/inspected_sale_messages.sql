-- Every record of the sale log with the first reason, if any, why it is not a typed event.
-- uses: log_messages
WITH shaped AS (
    SELECT *, CASE split_part(topic, '.', 2)
                  WHEN 'create' THEN ['sale_id', 'client_id', 'items', 'price', 'timestamp', 'raw_timestamp_sec']
                  ELSE ['sale_id', 'timestamp', 'raw_timestamp_sec'] END AS numeric_fields
    FROM log_messages
    WHERE log_name = 'sale_log'
), checked AS (
    SELECT *, list_filter(numeric_fields, lambda field: json_type(body, field) <> 'NULL' AND NOT if(
        field IN ('sale_id', 'client_id', 'items'),
        json_type(body, field) IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(body, field) AS INTEGER) IS NOT NULL,
        json_type(body, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')))[1] AS mistyped
    FROM shaped
)
SELECT *, CASE WHEN split_part(topic, '.', 2) NOT IN ('create', 'update', 'delete', 'cancel') THEN 'unknown_topic'
               WHEN value IS NULL THEN 'null_value'
               WHEN body IS NULL THEN 'not_json'
               WHEN mistyped IS NOT NULL THEN 'wrong_type' END AS invalid_reason
FROM checked
