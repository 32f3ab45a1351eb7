-- Uses: archived_events recent_window
WITH live AS (FROM <build_session_readings over recent_window>)
SELECT 'live' AS origin, * EXCLUDE (day) FROM live
UNION ALL
SELECT 'stored', * EXCLUDE (day) FROM <build_session_readings over archived_events>
WHERE session_id NOT IN (SELECT session_id FROM live)
