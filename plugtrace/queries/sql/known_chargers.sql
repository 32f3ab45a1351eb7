-- Uses: recent_window
SELECT charger_id, count(*) FILTER (action = 'StartTransaction') > 0 AS has_sessions,
    charger_id IN (SELECT charger_id FROM recent_window) AS seen_live
FROM raw_events
WHERE action = 'StartTransaction' OR event_id IN (SELECT event_id FROM recent_window)
GROUP BY charger_id
