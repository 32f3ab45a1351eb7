"""Reports on faults and connector states."""

from pyspark.sql import DataFrame, SparkSession

from plugtrace.operators import faults, firmware, statuses
from plugtrace.operators.sessions import reconstruct_sessions
from plugtrace.sources.snapshot import raw_events


def fault_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reported fault with its connector, error code and timestamp."""
    return faults.fault_events(raw_events(spark, folder)).drop("ingest_ts")


def fault_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count fault reports per connector and day, before and after deduplication."""
    return faults.count_faults(raw_events(spark, folder))


def fault_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group repeated fault reports into incidents, each with its time to recovery."""
    return faults.fault_episodes(raw_events(spark, folder))


def session_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the faults that occurred during a session, with that session's outcome."""
    events = raw_events(spark, folder)
    return faults.session_faults(
        reconstruct_sessions(events), faults.distinct_faults(events)
    )


def status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each connector's state history as intervals."""
    return statuses.status_intervals(raw_events(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the frequency of each connector state transition and the time in the prior state."""
    return statuses.status_transitions(status_intervals(spark, folder))


def connector_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each connector's daily downtime and availability."""
    end_time = statuses.latest_payload_time(raw_events(spark, folder))
    return statuses.connector_availability(status_intervals(spark, folder), end_time)


def firmware_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize faults and unclosed sessions by vendor, model and firmware version."""
    events = raw_events(spark, folder)
    return firmware.firmware_reliability(events, reconstruct_sessions(events))
