-- The replies that tie a transaction to the connector of the latest Start with their message id.
-- Uses: distinct_events
SELECT reply.* REPLACE (asked.connector_id AS connector_id)
FROM (FROM distinct_events WHERE action IS NULL AND transaction_id IS NOT NULL) AS reply
ASOF LEFT JOIN (FROM distinct_events WHERE action = 'StartTransaction') AS asked
    USING (charger_id, unique_id, arrival)
