SELECT asked.event_id, asked.charger_id, asked.action,
    CASE reply.msg_type WHEN 3 THEN 'result' WHEN 4 THEN 'error' ELSE 'unanswered' END AS outcome,
    reply.event_id AS reply_event_id,
    (epoch_us(reply.ingest_ts) - epoch_us(asked.ingest_ts)) / 1e6 AS latency_seconds
FROM raw_events AS asked
LEFT JOIN (FROM raw_events WHERE msg_type IN (3, 4)) AS reply
    ON reply.charger_id = asked.charger_id AND reply.unique_id = asked.unique_id
    AND (reply.ingest_ts, reply.event_id) > (asked.ingest_ts, asked.event_id)
    AND reply.ingest_ts <= asked.ingest_ts + INTERVAL 60 SECOND
WHERE asked.msg_type = 2
QUALIFY row_number() OVER (PARTITION BY asked.event_id ORDER BY reply.ingest_ts, reply.event_id) = 1
