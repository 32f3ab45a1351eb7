-- Uses: parsed_events
SELECT reason, count(*) AS stops FROM parsed_events WHERE action = 'StopTransaction' GROUP BY reason
