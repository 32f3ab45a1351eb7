-- Uses: charger_daily
SELECT grain, period, charger_id,
    round_even(sum(round(total_energy_kwh * 1000)) / 10, 0) / 100 + 0.0 AS energy_kwh,
    round_even(avg(round(utilization_pct * 100)), 0) / 100 + 0.0 AS avg_utilization_pct,
    sum(session_count)::BIGINT AS sessions, sum(fault_count)::BIGINT AS faults,
    rank() OVER (PARTITION BY period ORDER BY energy_kwh DESC) AS energy_rank
FROM (
    SELECT *, unnest(['day', 'month']) AS grain,
        unnest([strftime(day, '%Y-%m-%d'), strftime(day, '%Y-%m')]) AS period
    FROM charger_daily
)
GROUP BY grain, period, charger_id
