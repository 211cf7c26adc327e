WITH points AS (
    SELECT *, CASE WHEN event_type = 'CREATE' THEN price
                   WHEN event_type = 'UPDATE' AND changed_field = 'price'
                        AND regexp_full_match(new_value, '-?[0-9]+(\.[0-9]+)?') THEN new_value::DOUBLE END AS new_price
    FROM (SELECT DISTINCT * FROM sale_history WHERE sale_id IS NOT NULL)
)
SELECT sale_id, count(*) FILTER (event_type = 'UPDATE') OVER w AS change_no, event_id, timestamp AS changed_at,
       lag(new_price) OVER w AS old_price, new_price,
       epoch_ms(timestamp) - epoch_ms(lag(timestamp) OVER w) AS ms_since_previous
FROM points
WHERE new_price IS NOT NULL
WINDOW w AS (PARTITION BY sale_id ORDER BY timestamp NULLS FIRST, event_type, event_id NULLS FIRST, new_price
             ROWS UNBOUNDED PRECEDING)
QUALIFY event_type = 'UPDATE'
