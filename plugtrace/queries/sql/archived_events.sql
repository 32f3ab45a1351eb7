-- The events that the archive holds while it lags five minutes behind.
SELECT * FROM raw_events
WHERE ingest_ts < (SELECT max(ingest_ts) FROM raw_events) - INTERVAL 5 MINUTE
