-- The current state of each sale in `sale_events`, which the using statement defines.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY sale_id
        ORDER BY timestamp NULLS FIRST, list_position(['CREATE', 'UPDATE', 'DELETE'], event_type), event_id NULLS FIRST,
                 client_id NULLS FIRST, price NULLS FIRST, items NULLS FIRST, changed_field NULLS FIRST,
                 new_value NULLS FIRST, reason NULLS FIRST) AS step
    FROM (SELECT DISTINCT * FROM sale_events WHERE sale_id IS NOT NULL)
), created AS (
    SELECT * FROM numbered WHERE event_type = 'CREATE' QUALIFY step = max(step) OVER (PARTITION BY sale_id)
), ended AS (
    SELECT n.* FROM numbered n JOIN created c USING (sale_id)
    WHERE n.event_type = 'DELETE' AND n.step > c.step
    QUALIFY n.step = min(n.step) OVER (PARTITION BY n.sale_id)
), updated AS (
    SELECT sale_id, count(*) AS applied,
           arg_max(n.new_value, n.step) FILTER (n.changed_field = 'price') AS price,
           arg_max(n.new_value, n.step) FILTER (n.changed_field = 'items') AS items
    FROM numbered n JOIN created c USING (sale_id) LEFT JOIN ended e USING (sale_id)
    WHERE n.event_type = 'UPDATE' AND n.step > c.step AND (e.step IS NULL OR n.step < e.step)
      AND (n.changed_field = 'price' AND regexp_full_match(n.new_value, '-?[0-9]+(\.[0-9]+)?')
           OR n.changed_field = 'items' AND regexp_full_match(n.new_value, '[0-9]{1,9}'))
    GROUP BY sale_id
)
SELECT sale_id, c.client_id, coalesce(u.price::DOUBLE, c.price) AS price, coalesce(u.items::INTEGER, c.items) AS items,
       c.timestamp AS created_at, if(e.step IS NULL, 'active', 'cancelled') AS status, e.timestamp AS cancelled_at,
       e.reason, coalesce(u.applied, 0) AS updates_applied
FROM created c LEFT JOIN ended e USING (sale_id) LEFT JOIN updated u USING (sale_id)
