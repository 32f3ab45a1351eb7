-- Uses: distinct_events
WITH reports AS (
    SELECT *, row_number() OVER (PARTITION BY charger_id, connector_id ORDER BY payload_time, event_id)
        - row_number() OVER (
            PARTITION BY charger_id, connector_id, status ORDER BY payload_time, event_id) AS run
    FROM distinct_events
    WHERE action = 'StatusNotification' AND status IS NOT NULL AND payload_time IS NOT NULL
), runs AS (
    SELECT first(event_id ORDER BY payload_time, event_id) AS event_id, charger_id, connector_id,
        status, min(payload_time) AS from_time, count(*) AS notifications
    FROM reports
    GROUP BY charger_id, connector_id, status, run
)
SELECT * EXCLUDE (notifications), lead(from_time) OVER history AS to_time,
    lead(status) OVER history AS next_status, notifications
FROM runs
WINDOW history AS (PARTITION BY charger_id, connector_id ORDER BY from_time, event_id)
