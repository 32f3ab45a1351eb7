-- Uses: build_sessions fault_events
SELECT start_event_id, event_id AS fault_event_id, charger_id, error_code, stop_reason,
    (epoch_us(end_time) - epoch_us(fault_time)) / 1e6 AS seconds_before_end
FROM build_sessions AS held JOIN fault_events AS fault USING (charger_id)
WHERE fault.connector_id IN (0, held.connector_id) AND fault_time BETWEEN start_time AND end_time
    AND event_id IN (SELECT frame_id FROM frame_copies)
