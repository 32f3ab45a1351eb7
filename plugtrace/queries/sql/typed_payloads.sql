-- Uses: parsed_events
SELECT event_id, charger_id, action, connector_id, transaction_id, status, error_code, reason,
    payload_time, event_time, sample_time
FROM parsed_events
