SELECT sale_id,
       count(*) FILTER (event_type = 'CREATE') AS creates,
       count(*) FILTER (event_type = 'UPDATE') AS updates,
       count(*) FILTER (event_type = 'DELETE') AS deletes,
       count(*) FILTER (event_type <> 'CREATE' AND timestamp < created) AS before_create,
       count(*) FILTER (event_type <> 'DELETE' AND timestamp > deleted) AS after_delete
FROM (
    SELECT *, min(timestamp) FILTER (event_type = 'CREATE') OVER (PARTITION BY sale_id) AS created,
           min(timestamp) FILTER (event_type = 'DELETE') OVER (PARTITION BY sale_id) AS deleted
    FROM (SELECT DISTINCT * FROM sale_history WHERE sale_id IS NOT NULL)
)
GROUP BY sale_id
HAVING creates <> 1 OR deletes > 1 OR before_create > 0 OR after_delete > 0
