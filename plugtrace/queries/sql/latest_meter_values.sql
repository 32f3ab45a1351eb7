SELECT DISTINCT ON (charger_id) charger_id, event_id, payload, ingest_ts
FROM raw_events
WHERE action = 'MeterValues'
ORDER BY charger_id, event_id DESC
