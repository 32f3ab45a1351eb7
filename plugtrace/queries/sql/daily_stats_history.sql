-- Each publication is rebuilt in full, as a fleet of its own whose ids carry its date.
WITH dates AS (
    SELECT published_on, row_number() OVER in_time AS place, lead(published_on) OVER in_time AS next
    FROM (SELECT DISTINCT ingest_ts::DATE AS published_on FROM raw_events)
    WINDOW in_time AS (ORDER BY published_on)
), known AS (
    SELECT raw_events.* REPLACE (event_id * 10000 + place AS event_id,
        published_on || charger_id AS charger_id)
    FROM raw_events JOIN dates ON ingest_ts::DATE <= published_on
), shown AS (
    SELECT charger_id[11:] AS charger, day, published_on, next,
        session_count, total_energy_kwh, utilization_pct, fault_count,
        place - row_number() OVER (PARTITION BY charger, day, session_count, total_energy_kwh,
            utilization_pct, fault_count ORDER BY place) AS run
    FROM <charger_daily over known> JOIN dates ON charger_id[:10] = published_on::VARCHAR
)
SELECT charger AS charger_id, day,
    row_number() OVER (PARTITION BY charger, day ORDER BY min(published_on)) AS version_no,
    min(published_on) AS valid_from, last(next ORDER BY published_on) AS valid_to,
    session_count, total_energy_kwh, utilization_pct, fault_count
FROM shown
GROUP BY charger, day, session_count, total_energy_kwh, utilization_pct, fault_count, run
