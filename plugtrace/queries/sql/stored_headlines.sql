-- Uses: archived_events recent_window newest_events
SELECT grain AS section, period AS item, energy_kwh, sessions, faults
FROM <period_totals over archived_events>
UNION ALL BY NAME
SELECT 'coverage' AS section, 'all' AS item, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT charger_id) AS chargers
FROM <build_daily_stats over archived_events>
UNION ALL BY NAME
SELECT 'live' AS section, 'all' AS item,
    (SELECT count(DISTINCT charger_id) FROM recent_window) AS chargers_seen,
    count(DISTINCT charger_id) AS chargers_in_session
FROM <build_sessions over recent_window> WHERE status = 'active'
UNION ALL BY NAME
SELECT 'newest' AS section, list_position::VARCHAR AS item, * EXCLUDE (list_position)
FROM newest_events
