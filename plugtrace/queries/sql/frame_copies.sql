-- Every event with the lowest id among the copies of its frame.
WITH contents AS (
    SELECT event_id, list(fullkey || '=' || CASE
        WHEN node.type = 'DOUBLE' THEN regexp_replace(atom::VARCHAR, '\.0$', '')
        ELSE coalesce(atom::VARCHAR, node.type) END ORDER BY fullkey) AS content
    FROM raw_events, json_tree(if(json_type(payload) = 'OBJECT', payload, '{}')) AS node
    GROUP BY event_id
)
SELECT event_id, charger_id, ingest_ts,
    min(event_id) OVER (PARTITION BY charger_id, msg_type, unique_id, action, content) AS frame_id
FROM raw_events JOIN contents USING (event_id)
