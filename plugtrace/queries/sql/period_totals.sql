-- Uses: charger_ranking
SELECT grain, period, sum(round(energy_kwh * 100)) / 100 AS energy_kwh,
    sum(sessions)::BIGINT AS sessions, sum(faults)::BIGINT AS faults
FROM charger_ranking
GROUP BY grain, period
