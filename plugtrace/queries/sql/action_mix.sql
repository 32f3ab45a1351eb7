SELECT action, count(*) AS calls, rank() OVER (ORDER BY calls DESC) AS frequency_rank
FROM raw_events
WHERE action IS NOT NULL
GROUP BY action
