-- uses: logged_events
SELECT timestamp::DATE AS event_day, event_type,
       count(*) AS events, count(DISTINCT sale_id) AS sale_count, coalesce(sum(price), 0) AS price_sum,
       count(*) FILTER (is_new) AS added
FROM (
    SELECT DISTINCT *, false AS is_new FROM sale_history
    UNION ALL
    SELECT *, true FROM (SELECT * FROM logged_events EXCEPT SELECT * FROM sale_history)
)
WHERE timestamp IS NOT NULL
GROUP BY ALL
