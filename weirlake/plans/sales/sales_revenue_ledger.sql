WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY sale_id
        ORDER BY timestamp, list_position(['CREATE', 'UPDATE', 'DELETE'], event_type), event_id NULLS FIRST,
                 client_id NULLS FIRST, price NULLS FIRST, items NULLS FIRST, changed_field NULLS FIRST,
                 new_value NULLS FIRST, reason NULLS FIRST) AS step
    FROM (SELECT DISTINCT * FROM sale_history WHERE sale_id IS NOT NULL AND timestamp IS NOT NULL)
), valued AS (
    SELECT *, arg_max(event_type, step) FILTER (event_type <> 'UPDATE') OVER (PARTITION BY sale_id ORDER BY step) AS phase,
           CASE WHEN event_type = 'CREATE' THEN coalesce(price, 0)::VARCHAR
                WHEN event_type = 'DELETE' THEN '0'
                WHEN phase = 'CREATE' AND changed_field = 'price' AND regexp_full_match(new_value, '-?[0-9]+(\.[0-9]+)?')
                    THEN new_value END::DECIMAL(38, 2) AS worth
    FROM numbered
), changes AS (
    SELECT *, worth - coalesce(lag(worth IGNORE NULLS) OVER (PARTITION BY sale_id ORDER BY step), 0) AS change FROM valued
)
SELECT timestamp::DATE AS event_day,
       coalesce(sum(change) FILTER (event_type = 'CREATE'), 0) AS booked,
       coalesce(sum(change) FILTER (event_type = 'UPDATE'), 0) AS repriced,
       coalesce(sum(change) FILTER (event_type = 'DELETE'), 0) AS cancelled,
       sum(coalesce(sum(change), 0)) OVER (ORDER BY event_day) AS balance
FROM changes
GROUP BY event_day
