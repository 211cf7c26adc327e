WITH saves AS (
    SELECT * FROM client_history
    WHERE event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, event_timestamp ORDER BY event_id DESC, name DESC, email DESC) = 1
), marked AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER w OR email IS DISTINCT FROM lag(email) OVER w AS starts
    FROM saves
    WINDOW w AS (PARTITION BY client_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client_id ORDER BY event_timestamp) AS version_no FROM marked
)
SELECT client_id, version_no, name, email,
       min(event_timestamp) AS valid_from,
       lead(min(event_timestamp)) OVER (PARTITION BY client_id ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current,
       count(*) AS saves
FROM numbered
GROUP BY client_id, version_no, name, email
