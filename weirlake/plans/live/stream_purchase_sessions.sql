WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY client_id ORDER BY timestamp) + INTERVAL 30 MINUTE AS opens
    FROM sale_history
    WHERE event_type = 'CREATE' AND client_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT client_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS purchases, coalesce(sum(price), 0) AS revenue
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY timestamp) AS session FROM marked)
GROUP BY client_id, session
