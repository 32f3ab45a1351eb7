-- Uses: build_daily_stats
SELECT charger_id, 0::BIGINT AS connector_id, site_id, day,
    sum(session_count)::BIGINT AS session_count,
    sum(round(total_energy_kwh * 1000)) / 1000 AS total_energy_kwh,
    round_even(avg(round(avg_power * 100)), 0) / 100 AS avg_power,
    max(peak_power) AS peak_power,
    coalesce(sum(round(seconds_in_session * 1e6)), 0) / 1e6 AS seconds_in_session,
    round_even(avg(round(utilization_pct * 100)), 0) / 100 + 0.0 AS utilization_pct,
    sum(fault_count)::BIGINT AS fault_count
FROM build_daily_stats
GROUP BY charger_id, site_id, day
