-- Uses: traced_events
WITH steps AS (
    SELECT charger_id, connector_id, sample_time::DATE AS day,
        energy_register_kwh::DECIMAL(18, 6)
            - lag(energy_register_kwh::DECIMAL(18, 6)) OVER history AS step,
        start_event_id = lag(start_event_id) OVER history AS is_one_session
    FROM traced_events
    WHERE action = 'MeterValues' AND energy_register_kwh IS NOT NULL AND connector_id > 0
    WINDOW history AS (PARTITION BY charger_id, connector_id ORDER BY arrival)
)
SELECT charger_id, connector_id, day,
    sum(greatest(step, 0))::DOUBLE AS metered_kwh,
    sum(if(step > 0 AND is_one_session, step, 0))::DOUBLE AS in_session_kwh,
    sum(if(step > 0 AND NOT is_one_session, step, 0))::DOUBLE AS between_sessions_kwh,
    sum(if(step > 0 AND is_one_session IS NULL, step, 0))::DOUBLE AS sessionless_kwh,
    count(*) FILTER (step < 0) AS falls
FROM steps WHERE step IS NOT NULL
GROUP BY ALL
