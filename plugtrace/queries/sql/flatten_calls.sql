-- Uses: measured_events
SELECT event_id, charger_id, action, connector_id, transaction_id, call_time AS "timestamp",
    status, error_code, reason, power_kw, energy_register_kwh, soc_pct,
    CASE WHEN json_type(samples[1], '$.context') = 'VARCHAR'
        THEN samples[1] ->> 'context' END AS meter_context
FROM measured_events
WHERE action IS NOT NULL
