-- Uses: build_sessions
SELECT event_id, session_id, frame.charger_id, frame.connector_id, sample_time AS "timestamp",
    power_kw, soc_pct, energy_register_kwh, day
FROM traced_events AS frame JOIN build_sessions USING (start_event_id)
WHERE action = 'MeterValues'
