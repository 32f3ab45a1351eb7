-- Uses: measured_events
SELECT event_id, charger_id, connector_id, sample_time, power_kw, energy_register_kwh,
    energy_interval_kwh, current_a, voltage_v, soc_pct, current_offered_a, power_offered_w
FROM measured_events
WHERE action = 'MeterValues'
