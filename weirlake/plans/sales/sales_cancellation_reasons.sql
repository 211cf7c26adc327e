WITH cancellations AS (
    SELECT * FROM sale_history
    WHERE event_type = 'DELETE' AND sale_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY timestamp, event_id NULLS FIRST, reason NULLS FIRST) = 1
), creations AS (
    SELECT sale_id, min(timestamp) AS created FROM sale_history WHERE event_type = 'CREATE' GROUP BY sale_id
)
SELECT date_trunc('month', timestamp)::DATE AS cancel_month,
       coalesce(nullif(lower(trim(reason, ' ')), ''), 'unknown') AS reason_key,
       count(*) AS cancellations,
       count(*) FILTER (created <= timestamp) AS matched,
       median((epoch_ms(timestamp) - epoch_ms(created)) / 3600000) FILTER (created <= timestamp) AS median_hours
FROM cancellations LEFT JOIN creations USING (sale_id)
GROUP BY ALL
