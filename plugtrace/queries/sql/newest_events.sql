SELECT row_number() OVER (ORDER BY event_id DESC) AS list_position, *, count(*) OVER () AS total_rows
FROM raw_events
QUALIFY list_position <= 50
