-- Uses: parsed_events
SELECT status, count(*) AS notifications
FROM parsed_events
WHERE action = 'StatusNotification'
GROUP BY status
