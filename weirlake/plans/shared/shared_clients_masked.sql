SELECT sha256('shared:' || client_id) AS client_key, sha256('shared:' || email) AS email_key,
       CASE WHEN contains(email, '@') THEN split_part(email, '@', -1) END AS email_domain,
       make_timestamp(epoch_us(processed_at))::DATE AS processed_day
FROM client_snapshot
