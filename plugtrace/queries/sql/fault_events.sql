-- Uses: parsed_events
SELECT event_id, charger_id, connector_id, status, error_code, stated_time AS fault_time,
    stated_time::DATE AS day
FROM parsed_events
WHERE action = 'StatusNotification' AND error_code NOT IN ('', 'NoError')
    AND stated_time IS NOT NULL
