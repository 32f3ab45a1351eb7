"""Reports on the last hour, alone or combined with stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plugtrace.operators import explorer, live
from plugtrace.operators.payloads import filter_by_action
from plugtrace.operators.sessions import extract_session_readings
from plugtrace.operators.tracing import sessionize_events
from plugtrace.plans import dashboard, gold
from plugtrace.plans.landing import land_events
from plugtrace.protocol import START
from plugtrace.sources.snapshot import charger_sites, raw_events
from plugtrace.sources.warehouse import Warehouse

ARCHIVE_LAG_MINUTES = 5


def _filter_archived_events(events: DataFrame) -> DataFrame:
    return events.filter(
        col("ingest_ts") < live.get_lookback_cutoff(events, ARCHIVE_LAG_MINUTES)
    )


def recent_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frames that landed in the last hour."""
    return live.filter_live_window(raw_events(spark, folder))


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest power and state of charge for each charger seen in the last hour."""
    return live.get_latest_readings(recent_window(spark, folder))


def charger_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return session state, power, state of charge and running energy per recently seen charger."""
    return live.charger_overview(raw_events(spark, folder))


def live_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last hour's sessions, with running energy for those still charging."""
    return live.live_sessions(raw_events(spark, folder), charger_sites(spark, folder))


def live_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data's as-of time and the counts of chargers seen and in session."""
    return live.live_totals(raw_events(spark, folder))


def session_explorer(spark: SparkSession, folder: str) -> DataFrame:
    """List each charger's current sessions followed by its stored history, newest first."""
    warehouse = Warehouse.temporary(spark)
    events = raw_events(spark, folder)
    gold.build_sessions(warehouse, _filter_archived_events(events))
    return explorer.session_explorer(
        live.live_sessions(events), warehouse.sessions.read()
    )


def freshest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's readings from the last hour, falling back to its archived readings."""
    events = raw_events(spark, folder)
    recent = extract_session_readings(
        sessionize_events(live.filter_live_window(events))
    )
    stored = extract_session_readings(
        sessionize_events(_filter_archived_events(events))
    )
    return explorer.freshest_readings(recent, stored).drop("day")


def known_chargers(spark: SparkSession, folder: str) -> DataFrame:
    """List the chargers that have a session or were seen in the last hour."""
    events = raw_events(spark, folder)
    # Every Start opens a session, so there is no need to reconstruct sessions.
    return explorer.list_known_chargers(
        filter_by_action(events, START), live.filter_live_window(events)
    )


def latest_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently landed frame for each charger."""
    return live.get_latest_events(raw_events(spark, folder))


def latest_meter_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently landed meter frame for each charger."""
    return live.get_latest_meter_values(raw_events(spark, folder))


def newest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most recently landed frames and the landing table's row count."""
    return explorer.preview_table(raw_events(spark, folder), "event_id", newest=True)


def live_charging_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the charging curve of each selectable session, up to the latest landed reading."""
    warehouse = Warehouse.temporary(spark)
    events = raw_events(spark, folder)
    land_events(warehouse, events, load_id="snapshot")
    gold.build_sessions_and_readings(warehouse, _filter_archived_events(events))
    return dashboard.live_charging_curve(warehouse)


def stored_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard KPIs using only the stored daily and landing tables."""
    warehouse = Warehouse.temporary(spark)
    events = raw_events(spark, folder)
    land_events(warehouse, events, load_id="snapshot")
    archived = _filter_archived_events(events)
    gold.build_sessions(warehouse, archived)
    gold.build_daily_stats(warehouse, archived)
    return dashboard.headlines(warehouse)
