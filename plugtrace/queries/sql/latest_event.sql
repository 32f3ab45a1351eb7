SELECT DISTINCT ON (charger_id) * FROM raw_events ORDER BY charger_id, event_id DESC
