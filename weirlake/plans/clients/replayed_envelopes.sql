SELECT * FROM client_log WHERE regexp_full_match(topic, 'clients\.(create|update|delete)\.v1')
