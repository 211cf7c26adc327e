-- uses: logged_events
SELECT date_trunc('hour', timestamp) AS hour_start, event_type, count(*) AS events,
       coalesce(sum(price), 0) AS revenue, coalesce(sum(items), 0)::BIGINT AS items, max(price) AS max_price
FROM logged_events
WHERE timestamp IS NOT NULL
GROUP BY ALL
