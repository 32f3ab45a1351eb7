-- Uses: build_sessions fault_events
WITH boots AS (
    SELECT charger_id, arrival, list_transform(
        ['$.chargePointVendor', '$.chargePointModel', '$.firmwareVersion'],
        lambda path: CASE WHEN json_type(body, path) = 'VARCHAR' THEN body ->> path END) AS setup
    FROM distinct_events WHERE action = 'BootNotification'
)
SELECT setup[1] AS vendor, setup[2] AS model, setup[3] AS firmware,
    count(DISTINCT frame.charger_id) AS chargers,
    count(*) FILTER (action = 'BootNotification') AS boots,
    count(start_event_id) AS sessions,
    count(start_event_id) - count(end_time) AS unclosed_sessions,
    coalesce(fsum(total_energy_kwh), 0) AS energy_kwh,
    count(fault.event_id) AS faults,
    100 * faults / nullif(sessions, 0) AS faults_per_100_sessions
FROM distinct_events AS frame
ASOF LEFT JOIN boots USING (charger_id, arrival)
LEFT JOIN build_sessions ON start_event_id = frame.event_id
LEFT JOIN fault_events AS fault ON fault.event_id = frame.event_id
GROUP BY setup
