-- Every distinct Start, Stop and meter frame with its connector and its session.
-- Uses: linking_replies
WITH placed AS (
    SELECT * FROM distinct_events WHERE action IN ('StartTransaction', 'MeterValues')
    UNION ALL
    SELECT stop.* REPLACE (link.connector_id AS connector_id)
    FROM (FROM distinct_events WHERE action = 'StopTransaction') AS stop
    ASOF LEFT JOIN (FROM linking_replies WHERE connector_id IS NOT NULL) AS link
        USING (charger_id, transaction_id, arrival)
), slotted AS (
    SELECT *, coalesce(connector_id::VARCHAR, 'None') AS slot FROM placed
)
SELECT frame.*,
    CASE WHEN boundary.action = 'StartTransaction' AND frame.action <> 'StartTransaction'
            THEN boundary.event_id
        WHEN frame.action = 'StartTransaction' THEN frame.event_id END AS start_event_id
FROM slotted AS frame
ASOF LEFT JOIN (FROM slotted WHERE action <> 'MeterValues') AS boundary
    ON frame.charger_id = boundary.charger_id AND frame.slot = boundary.slot
    AND frame.arrival > boundary.arrival
