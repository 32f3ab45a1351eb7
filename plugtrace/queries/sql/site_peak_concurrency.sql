-- Uses: build_sessions
WITH lasting AS (FROM build_sessions WHERE duration > 0), counted AS (
    SELECT own.site_id, own.start_time, count(*) AS running
    FROM lasting AS own
    JOIN lasting AS other ON own.site_id IS NOT DISTINCT FROM other.site_id
        AND other.start_time <= own.start_time AND own.start_time < other.end_time
    GROUP BY own.site_id, own.start_time, own.start_event_id
)
SELECT site_id, count(*) AS sessions, max(running) AS peak_sessions,
    first(start_time ORDER BY running DESC, start_time) AS peak_time
FROM counted
GROUP BY site_id
