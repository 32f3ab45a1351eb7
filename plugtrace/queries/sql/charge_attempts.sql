-- Uses: build_sessions
WITH uses AS (
    SELECT *, CASE WHEN json_type(body, '$.idTag') = 'VARCHAR' THEN body ->> 'idTag' END AS id_tag
    FROM distinct_events
    WHERE action = 'StartTransaction' OR (action = 'Authorize' AND msg_type = 2)
), attempts AS (
    SELECT *, lead({'id': event_id, 'action': action, 'landed': ingest_ts})
        OVER (PARTITION BY charger_id, id_tag ORDER BY arrival) AS next_use
    FROM uses QUALIFY action = 'Authorize'
)
SELECT attempt.event_id, attempt.charger_id, id_tag,
    CASE WHEN reply.ingest_ts <= attempt.ingest_ts + INTERVAL 60 SECOND
        AND json_type(reply.body, '$.idTagInfo.status') = 'VARCHAR'
        THEN reply.body ->> '$.idTagInfo.status' END AS decision,
    start_event_id, total_energy_kwh AS energy_kwh,
    CASE WHEN energy_kwh > 0 THEN 'charged' WHEN start_event_id IS NOT NULL THEN 'started'
        WHEN decision = 'Accepted' THEN 'not_started' WHEN decision IS NULL THEN 'undecided'
        ELSE 'refused' END AS outcome
FROM attempts AS attempt
ASOF LEFT JOIN (FROM distinct_events WHERE msg_type IN (3, 4)) AS reply
    ON attempt.charger_id = reply.charger_id AND attempt.unique_id = reply.unique_id
    AND attempt.arrival < reply.arrival
LEFT JOIN build_sessions ON start_event_id = CASE WHEN id_tag IS NOT NULL
    AND next_use.landed <= attempt.ingest_ts + INTERVAL 3600 SECOND THEN next_use.id END
