"""Explicit schemas for every input and stored table. Schema inference is never used."""

FRAME_COLUMNS = ("charger_id", "msg_type", "unique_id", "action", "payload")
EVENT_COLUMNS = ("event_id", *FRAME_COLUMNS, "ingest_ts")

# Frames are applied in ingestion order, regardless of event time.
ARRIVAL = ("ingest_ts", "event_id")

# Composite keys: connector, message and transaction ids are scoped to a single charger.
CONNECTOR = ("charger_id", "connector_id")
MESSAGE = ("charger_id", "unique_id")
TRANSACTION = ("charger_id", "transaction_id")

RAW_EVENTS = (
    "event_id bigint, charger_id string, msg_type smallint, unique_id string, action string, "
    "payload string, ingest_ts timestamp"
)
FEED_LINES = "feed_seq bigint, received_ts timestamp, line_text string"
DROP_FILES = "file_name string, dropped_ts timestamp"
DROP_LINES = "file_name string, line_no bigint, line_text string"
CHARGER_SITES = "charger_id string, site_id string"

LANDING = (
    f"{RAW_EVENTS}, writer string, source string, source_seq bigint, ingest_day date, "
    "load_id string"
)
RECEIPTS = (
    "source string, ingested bigint, skipped bigint, total bigint, last_event_id bigint, "
    "load_id string, kind string, writer string, page string"
)
ARCHIVE = f"{RAW_EVENTS}, ingest_day date"
SESSIONS = (
    "start_event_id bigint, session_id string, charger_id string, site_id string, "
    "connector_id bigint, status string, start_time timestamp, end_time timestamp, "
    "duration double, total_energy_kwh double, avg_power double, peak_power double, "
    "event_count bigint, stop_reason string, day date"
)
READINGS = (
    "event_id bigint, session_id string, charger_id string, connector_id bigint, "
    "timestamp timestamp, power_kw double, soc_pct double, energy_register_kwh double, day date"
)
DAILY = (
    "charger_id string, connector_id bigint, site_id string, day date, session_count bigint, "
    "total_energy_kwh double, avg_power double, peak_power double, seconds_in_session double, "
    "utilization_pct double, fault_count bigint"
)
DAILY_HISTORY = (
    "charger_id string, day date, version_no bigint, valid_from date, valid_to date, "
    "session_count bigint, total_energy_kwh double, utilization_pct double, fault_count bigint"
)
OVERVIEW = (
    "charger_id string, start_event_id bigint, in_session boolean, current_power_kw double, "
    "energy_kwh_so_far double, session_minutes double, soc_pct double, last_seen timestamp"
)
SKETCHES = "landed bigint, chargers binary, frames binary, ingest_day date"


def column_types(schema: str) -> dict[str, str]:
    """Map the columns of a flat DDL schema to their types, preserving order."""
    return dict(column.split() for column in schema.split(","))


def column_names(schema: str) -> list[str]:
    """List the column names of a flat DDL schema."""
    return list(column_types(schema))
