-- Uses: parsed_events
SELECT error_code, count(*) AS notifications
FROM parsed_events
WHERE action = 'StatusNotification' AND status = 'Faulted'
GROUP BY error_code
