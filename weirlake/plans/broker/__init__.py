"""Message log monitoring reports: traffic, data loss, latency, duplicates and schema drift."""
