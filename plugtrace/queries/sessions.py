"""Reports on charging sessions and their energy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plugtrace.functions.times import format_month, utc_day
from plugtrace.operators import attempts, energy, explorer, sites, tracing
from plugtrace.operators.live import get_lookback_cutoff
from plugtrace.operators.sessions import (
    COMPLETED,
    reconstruct_sessions,
    extract_session_readings,
)
from plugtrace.plans import gold
from plugtrace.plans.archive import archive_days
from plugtrace.sources.snapshot import charger_sites, raw_events
from plugtrace.sources.warehouse import Warehouse


def _sessions_with_sites(spark: SparkSession, folder: str) -> DataFrame:
    return reconstruct_sessions(raw_events(spark, folder), charger_sites(spark, folder))


def transaction_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the replies that link a transaction id to a connector."""
    links = tracing.link_replies_to_connectors(
        tracing.extract_boundary_frames(raw_events(spark, folder))
    )
    return links.select(
        "event_id", "charger_id", "transaction_id", "connector_id", "ingest_ts"
    )


def session_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Start, Stop and meter frame with the session it belongs to, if any."""
    sessionized = tracing.sessionize_events(raw_events(spark, folder))
    return sessionized.select(
        "event_id", "charger_id", "action", "connector_id", "start_event_id"
    )


def transaction_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the mismatch between each charger's Start and Stop counts by cause."""
    return tracing.transaction_balance(
        tracing.sessionize_events(raw_events(spark, folder))
    )


def build_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sessions table with energy, power and status, partitioned by start day."""
    warehouse = Warehouse.temporary(spark)
    gold.build_sessions(
        warehouse, raw_events(spark, folder), charger_sites(spark, folder)
    )
    return warehouse.sessions.read()


def build_session_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of session meter readings, partitioned by session start day."""
    warehouse = Warehouse.temporary(spark)
    gold.build_readings(warehouse, raw_events(spark, folder))
    return warehouse.readings.read()


def refresh_with_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Build sessions as of last midnight, then refresh them with a three-day archive lookback."""
    warehouse = Warehouse.temporary(spark)
    events = raw_events(spark, folder)
    site_map = charger_sites(spark, folder)
    prior_events = events.filter(
        utc_day("ingest_ts") < utc_day(get_lookback_cutoff(events))
    )
    gold.build_sessions(warehouse, prior_events, site_map)
    archive_days(events, warehouse.archive)
    gold.refresh_with_lookback(warehouse, site_map)
    return warehouse.sessions.read()


def fleet_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return this month's completed sessions on connector 1 of chargers mapped to a site."""
    return explorer.fleet_slice(
        _sessions_with_sites(spark, folder),
        chargers=charger_sites(spark, folder).filter(col("site_id").isNotNull()),
        connector=1,
        status=COMPLETED,
        month=format_month(utc_day(get_lookback_cutoff(raw_events(spark, folder)))),
    )


def charging_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's curve of power, state of charge and cumulative energy delivered."""
    sessionized = tracing.sessionize_events(raw_events(spark, folder))
    return explorer.charging_curve(extract_session_readings(sessionized))


def site_hourly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's hourly load profile: session count, session seconds and energy."""
    return sites.site_hourly_energy(_sessions_with_sites(spark, folder))


def site_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent sessions at each site."""
    return sites.site_peak_concurrency(_sessions_with_sites(spark, folder))


def energy_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate energy as mean power times duration over each connector's first 60 power samples."""
    return energy.estimate_energy(raw_events(spark, folder))


def energy_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each completed session's metered energy with two power-based estimates."""
    return energy.energy_cross_check(
        tracing.sessionize_events(raw_events(spark, folder))
    )


def register_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Detect decreases in an energy register, which invalidate metered energy."""
    return energy.register_resets(raw_events(spark, folder))


def gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Infer charging sessions using only the time gaps between meter frames."""
    return energy.gap_sessions(raw_events(spark, folder))


def inferred_session_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the end times of sessions that have no Stop."""
    events = raw_events(spark, folder)
    return energy.inferred_session_ends(reconstruct_sessions(events), events)


def meter_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return metered energy per connector and day, inside and outside of sessions."""
    return energy.meter_balance(tracing.sessionize_events(raw_events(spark, folder)))


def charge_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each authorization with its decision, its session and the stage it reached."""
    events = raw_events(spark, folder)
    return attempts.charge_attempts(events, reconstruct_sessions(events))
