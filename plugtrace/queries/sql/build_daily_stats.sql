-- Rounding to eight places first removes the binary noise that would hide a decimal tie.
-- Uses: build_sessions fault_counts
WITH held AS (
    SELECT charger_id, connector_id, day, count(*) AS sessions, fsum(total_energy_kwh) AS energy,
        favg(avg_power) AS mean, max(peak_power) AS peak_power,
        coalesce(sum(duration::DECIMAL(18, 6)), 0)::DOUBLE AS seconds_in_session
    FROM build_sessions
    GROUP BY ALL
)
SELECT charger_id, connector_id, site_id, day, coalesce(sessions, 0) AS session_count,
    round_even(round(coalesce(energy, 0) * 1000, 8), 0) / 1000 + 0.0 AS total_energy_kwh,
    round_even(round(mean * 100, 8), 0) / 100 AS avg_power,
    peak_power, seconds_in_session,
    round_even(round(coalesce(seconds_in_session, 0) / 8.64, 8), 0) / 100 + 0.0 AS utilization_pct,
    coalesce(distinct_faults, 0) AS fault_count
FROM held
FULL JOIN fault_counts USING (charger_id, connector_id, day)
LEFT JOIN charger_sites USING (charger_id)
