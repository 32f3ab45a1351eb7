-- Uses: freshest_readings
WITH listed AS (
    SELECT session_id, bool_or(is_live) AS is_current
    FROM (SELECT session_id, true AS is_live FROM <build_sessions over recent_window>
            WHERE status = 'active'
        UNION ALL SELECT session_id, false FROM <build_sessions over archived_events>)
    GROUP BY session_id
)
SELECT session_id, row_number() OVER curve AS point_no, origin, is_current,
    event_id, charger_id, "timestamp", power_kw, soc_pct, energy_register_kwh,
    (energy_register_kwh::DECIMAL(18, 6)
        - first_value(energy_register_kwh::DECIMAL(18, 6) IGNORE NULLS) OVER curve
    )::DOUBLE AS cumulative_energy_kwh
FROM freshest_readings JOIN listed USING (session_id)
WINDOW curve AS (PARTITION BY session_id ORDER BY "timestamp", event_id)
