-- Uses: distinct_events
SELECT event_id, charger_id, connector_id, lag(sample_time) OVER history AS previous_time,
    sample_time, lag(energy_register_kwh) OVER history AS previous_kwh,
    energy_register_kwh AS register_kwh
FROM distinct_events
WHERE action = 'MeterValues' AND energy_register_kwh IS NOT NULL
WINDOW history AS (PARTITION BY charger_id, connector_id ORDER BY sample_time, event_id)
QUALIFY register_kwh < previous_kwh
