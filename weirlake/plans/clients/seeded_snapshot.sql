SELECT * FROM client_snapshot
