-- Uses: frame_copies
SELECT charger_id, sum(copies)::BIGINT AS landed, count(*) AS distinct_frames,
    landed - distinct_frames AS replays, max(copies) AS max_copies,
    max(spread) / 1e6 AS max_replay_seconds
FROM (
    SELECT charger_id, count(*) AS copies,
        epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts)) AS spread
    FROM frame_copies
    GROUP BY charger_id, frame_id
)
GROUP BY charger_id
