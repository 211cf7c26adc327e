-- uses: logged_events
SELECT timestamp::DATE AS event_day, event_type,
       count(*) AS row_count, count(DISTINCT sale_id) AS sale_count, sum(price) AS price_sum
FROM (
    SELECT * FROM sale_history WHERE (timestamp::DATE BETWEEN '2024-01-01' AND '2024-01-31') IS NOT TRUE
    UNION ALL
    SELECT * FROM logged_events WHERE timestamp::DATE BETWEEN '2024-01-01' AND '2024-01-31'
)
GROUP BY ALL
