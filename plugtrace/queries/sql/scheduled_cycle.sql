-- Each run is rebuilt in full, as a fleet of its own whose ids carry the run's number.
WITH runs AS (
    SELECT run_no, (SELECT max(ingest_ts) FROM raw_events) - to_minutes(ago) AS now
    FROM (VALUES (1, 1440), (2, 1), (3, 0)) AS schedule(run_no, ago)
), landed AS (
    SELECT raw_events.* REPLACE (event_id * 4 + run_no AS event_id,
        run_no || charger_id AS charger_id), ingest_ts >= now - INTERVAL 24 HOUR AS is_retained
    FROM raw_events JOIN runs ON ingest_ts <= now
), facts AS (
    SELECT charger_id, is_retained FROM landed
    UNION ALL BY NAME SELECT charger_id, start_event_id FROM <build_sessions over landed>
    UNION ALL BY NAME SELECT charger_id, event_id FROM <build_session_readings over landed>
    UNION ALL BY NAME
    SELECT charger_id, total_energy_kwh, fault_count FROM <build_daily_stats over landed>
)
SELECT charger_id[1]::INT AS run_no, charger_id[2:] AS charger_id,
    count(*) FILTER (is_retained) AS landing_rows, count(is_retained) AS archive_rows,
    count(start_event_id) AS sessions, count(event_id) AS readings,
    coalesce(sum(round(total_energy_kwh * 1000)), 0) / 1000 AS energy_kwh,
    coalesce(sum(fault_count), 0)::BIGINT AS faults
FROM facts GROUP BY ALL
