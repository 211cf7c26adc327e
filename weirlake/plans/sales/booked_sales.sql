-- The distinct creates of the history, and whether each one's sale has a delete.
SELECT DISTINCT *, coalesce(sale_id IN (SELECT sale_id FROM sale_history WHERE event_type = 'DELETE'), false) AS is_cancelled
FROM sale_history
WHERE event_type = 'CREATE'
