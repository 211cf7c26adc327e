-- uses: booked_sales
SELECT client_id, count(*) AS bookings, coalesce(sum(price), 0) AS revenue,
       min(timestamp) AS first_sale_at, max(timestamp) AS last_sale_at,
       EXISTS (FROM client_history h WHERE h.client_id = b.client_id) AS in_history,
       EXISTS (FROM client_rejects r WHERE r.client_id = b.client_id) AS in_rejects
FROM booked_sales b ANTI JOIN client_snapshot USING (client_id)
WHERE client_id IS NOT NULL
GROUP BY client_id
