-- Uses: fault_events frame_copies
SELECT charger_id, connector_id, day, count(*) AS fault_count,
    count(DISTINCT frame_id) AS distinct_faults
FROM fault_events JOIN frame_copies USING (event_id, charger_id)
GROUP BY ALL
