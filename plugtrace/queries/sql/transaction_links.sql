-- Uses: linking_replies
SELECT event_id, charger_id, transaction_id, connector_id, ingest_ts
FROM linking_replies
WHERE connector_id IS NOT NULL
