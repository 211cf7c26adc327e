-- uses: log_messages
WITH lags AS (
    SELECT topic, broker_day, epoch_us(timestamp) / 1e6 - coalesce(
        CASE WHEN json_type(body, 'timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (body ->> 'timestamp')::DOUBLE END,
        CASE WHEN json_type(body, 'raw_timestamp_sec') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN (body ->> 'raw_timestamp_sec')::DOUBLE END) AS lag
    FROM log_messages
    WHERE subscribed
)
SELECT topic, broker_day,
       CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'early' WHEN lag < 60 THEN 'under_minute'
            WHEN lag < 3600 THEN 'under_hour' WHEN lag < 86400 THEN 'under_day' ELSE 'day_or_more' END AS lag_band,
       count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, broker_day) AS share
FROM lags
GROUP BY 1, 2, 3
