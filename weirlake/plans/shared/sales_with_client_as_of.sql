-- uses: booked_sales
WITH saves AS (
    SELECT * FROM client_history
    WHERE event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, event_timestamp ORDER BY event_id DESC, name DESC, email DESC) = 1
)
SELECT b.event_id, b.sale_id, b.client_id, b.price, b.timestamp,
       s.name AS client_name, s.email AS client_email, s.event_timestamp AS client_as_of
FROM booked_sales b ASOF LEFT JOIN saves s ON b.client_id = s.client_id AND epoch_us(b.timestamp) / 1e6 >= s.event_timestamp
