-- Every record of both logs; `body` is its value if that is a JSON object.
WITH records AS (
    SELECT 'client_log' AS log_name, regexp_full_match(topic, 'clients\.(create|update|delete)\.v1') AS subscribed, *
    FROM client_log
    UNION ALL
    SELECT 'sale_log', regexp_full_match(topic, 'sales\.(create|update|delete)\.v1'), *
    FROM sale_log
)
SELECT *,
       make_timestamp(epoch_us(timestamp))::DATE AS broker_day,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
FROM (SELECT *, try(decode(value)) AS text FROM records)
