-- Uses: frame_copies
SELECT * FROM raw_events WHERE event_id IN (SELECT frame_id FROM frame_copies)
