"""The clients domain: ingest messages into a raw archive, validated zones and a latest-record snapshot."""
