-- Uses: build_session_readings
SELECT event_id, session_id, row_number() OVER curve AS point_no, "timestamp", power_kw, soc_pct,
    energy_register_kwh,
    (energy_register_kwh::DECIMAL(18, 6)
        - first_value(energy_register_kwh::DECIMAL(18, 6) IGNORE NULLS) OVER curve
    )::DOUBLE AS cumulative_energy_kwh
FROM build_session_readings
WINDOW curve AS (PARTITION BY session_id ORDER BY "timestamp", event_id)
