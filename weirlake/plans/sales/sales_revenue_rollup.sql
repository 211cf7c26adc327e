-- uses: booked_sales
SELECT grain, period,
       count(*) AS bookings, count(*) FILTER (is_cancelled) AS cancelled, count(DISTINCT client_id) AS buyers,
       coalesce(sum(items), 0)::BIGINT AS items, coalesce(sum(price), 0) AS gross,
       coalesce(sum(price) FILTER (NOT is_cancelled), 0) AS net
FROM (
    SELECT *, unnest(['day', 'month', 'year', 'total']) AS grain,
           unnest([strftime(timestamp, '%Y-%m-%d'), strftime(timestamp, '%Y-%m'), strftime(timestamp, '%Y'), 'all']) AS period
    FROM booked_sales
    WHERE timestamp IS NOT NULL
)
GROUP BY ALL
