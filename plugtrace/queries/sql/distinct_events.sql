-- The first copy of every frame, numbered in arrival order.
-- Uses: measured_events frame_copies
SELECT *, row_number() OVER (ORDER BY ingest_ts, event_id) AS arrival
FROM measured_events
WHERE event_id IN (SELECT frame_id FROM frame_copies)
