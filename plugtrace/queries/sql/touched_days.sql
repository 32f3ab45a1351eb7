-- Uses: parsed_events
SELECT DISTINCT ingest_ts::DATE AS ingest_day, stated_time::DATE AS content_day
FROM parsed_events
WHERE action = 'StartTransaction' AND stated_time IS NOT NULL
