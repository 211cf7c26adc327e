-- uses: booked_sales
SELECT client_id, name, email,
       count(event_type) AS bookings, count(*) FILTER (is_cancelled) AS cancelled,
       coalesce(sum(price) FILTER (NOT is_cancelled), 0) AS net_revenue, count(DISTINCT timestamp::DATE) AS active_days,
       min(timestamp) AS first_sale_at, max(timestamp) AS last_sale_at
FROM client_snapshot LEFT JOIN booked_sales USING (client_id)
GROUP BY ALL
