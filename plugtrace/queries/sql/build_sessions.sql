-- Uses: traced_events
WITH meters AS (
    SELECT start_event_id, count(*) AS frames, max(power_kw) AS peak,
        sum(power_kw::DECIMAL(18, 6))::DOUBLE / nullif(count(power_kw), 0) AS mean,
        arg_max(energy_register_kwh, arrival)::DECIMAL(18, 6)
            - arg_min(energy_register_kwh, arrival)::DECIMAL(18, 6) AS rise
    FROM traced_events
    WHERE action = 'MeterValues'
    GROUP BY start_event_id
), clock AS (
    SELECT coalesce(max(payload_time), max(ingest_ts)) AS now FROM parsed_events
)
SELECT start_event_id,
    concat_ws('|', opening.charger_id, opening.slot, replace(
        strftime(opening.event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')) AS session_id,
    opening.charger_id, site_id, opening.connector_id,
    CASE WHEN stop.event_id IS NOT NULL THEN 'completed'
        WHEN opening.event_time >= (FROM clock) - INTERVAL 3600 SECOND THEN 'active'
        ELSE 'incomplete' END AS status,
    opening.event_time AS start_time, stop.event_time AS end_time,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration,
    CASE WHEN rise IS NOT NULL THEN greatest(rise, 0)::DOUBLE
        ELSE coalesce(mean, 0) * duration / 3600 + 0.0 END AS total_energy_kwh,
    coalesce(mean, 0) AS avg_power, coalesce(peak, 0) AS peak_power,
    1 + coalesce(frames, 0) + (stop.event_id IS NOT NULL)::BIGINT AS event_count,
    stop.reason AS stop_reason, start_time::DATE AS day
FROM (FROM traced_events WHERE action = 'StartTransaction') AS opening
LEFT JOIN (FROM traced_events WHERE action = 'StopTransaction') AS stop USING (start_event_id)
LEFT JOIN meters USING (start_event_id)
LEFT JOIN charger_sites ON charger_sites.charger_id = opening.charger_id
