WITH letters AS (
    SELECT *, make_timestamp(epoch_us(processed_at))::DATE AS reject_day,
           row_number() OVER (PARTITION BY source_topic, invalid_reason, value ORDER BY processed_at) = 1 AS is_first
    FROM client_rejects
)
SELECT reject_day, source_topic, invalid_reason,
       count(*) AS row_count,
       count(*) FILTER (is_first) AS new_messages,
       (sum(new_messages) OVER (PARTITION BY source_topic, invalid_reason ORDER BY reject_day))::BIGINT AS backlog,
       count(DISTINCT client_id) AS client_count
FROM letters
GROUP BY 1, 2, 3
