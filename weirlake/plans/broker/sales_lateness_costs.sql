-- uses: sale_log_events
SELECT lateness_hours, count(*) FILTER (is_late) AS late_events, late_events / count(*) AS late_share,
       coalesce(sum(price) FILTER (is_late), 0) AS late_revenue
FROM (
    SELECT *, epoch_us(broker_time) >= epoch_us(date_trunc('hour', timestamp) + to_hours(1 + lateness_hours)) AS is_late
    FROM (SELECT *, unnest([0, 1, 6, 24, 72, 168, 336]) AS lateness_hours FROM sale_log_events)
    WHERE timestamp IS NOT NULL
)
GROUP BY lateness_hours
