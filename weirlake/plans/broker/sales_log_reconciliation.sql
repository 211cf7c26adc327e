-- uses: logged_events
SELECT timestamp::DATE AS event_day,
       count(*) FILTER (kind = 'logged') AS logged, count(*) FILTER (kind = 'stored') AS stored,
       count(*) FILTER (kind = 'missing') AS missing, count(*) FILTER (kind = 'surplus') AS surplus
FROM (
    SELECT timestamp, 'logged' AS kind FROM logged_events
    UNION ALL SELECT timestamp, 'stored' FROM sale_history
    UNION ALL SELECT timestamp, 'missing' FROM (FROM logged_events EXCEPT ALL FROM sale_history)
    UNION ALL SELECT timestamp, 'surplus' FROM (FROM sale_history EXCEPT ALL FROM logged_events)
)
GROUP BY event_day
HAVING missing + surplus > 0
