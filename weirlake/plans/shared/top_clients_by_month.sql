-- uses: booked_sales
WITH months AS (
    SELECT date_trunc('month', timestamp)::DATE AS sale_month, client_id,
           count(*) AS bookings, sum(price::VARCHAR::DECIMAL(38, 2)) AS revenue
    FROM booked_sales
    WHERE client_id IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT sale_month, (row_number() OVER (PARTITION BY sale_month ORDER BY revenue DESC, client_id))::INTEGER AS place,
       client_id, name, bookings, revenue
FROM months LEFT JOIN client_snapshot USING (client_id)
QUALIFY place <= 10
