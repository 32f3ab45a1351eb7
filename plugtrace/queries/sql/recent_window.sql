SELECT * FROM raw_events
WHERE ingest_ts >= (SELECT max(ingest_ts) FROM raw_events) - INTERVAL 60 MINUTE
