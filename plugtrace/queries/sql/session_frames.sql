-- Uses: traced_events
SELECT event_id, charger_id, action, connector_id, start_event_id FROM traced_events
