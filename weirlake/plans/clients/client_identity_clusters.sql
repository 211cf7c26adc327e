WITH RECURSIVE uses AS (
    SELECT DISTINCT client_id, email FROM client_history WHERE email <> '' AND NOT ends_with(email, '.invalid')
), reach (client_id, origin) AS (
    SELECT DISTINCT client_id, client_id FROM client_history
    UNION
    SELECT other.client_id, origin
    FROM reach JOIN uses own USING (client_id) JOIN uses other USING (email)
    WHERE other.client_id > origin
), members AS (
    SELECT client_id, min(origin) AS cluster_id FROM reach GROUP BY client_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT client_id) AS cluster_size, count(DISTINCT email) AS cluster_emails
    FROM members LEFT JOIN uses USING (client_id)
    GROUP BY cluster_id
)
SELECT * FROM members JOIN clusters USING (cluster_id)
