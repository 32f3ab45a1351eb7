"""Extract charger fault reports, group them into incidents and join them to affected sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
)

from plugtrace.functions.times import seconds_between, utc_day
from plugtrace.operators.ordered import collapse_runs
from plugtrace.operators.payloads import filter_by_action, with_payload_fields
from plugtrace.operators.ranges import range_join
from plugtrace.operators.replays import (
    dedup_frames,
    keep_first_copies,
    with_frame_digest,
)
from plugtrace.protocol import NO_ERROR, STATUS_NOTIFICATION
from plugtrace.schemas import CONNECTOR

WHOLE_CHARGER_CONNECTOR_ID = 0
FAULT_FIELDS = ("connector_id", "status", "error_code", "stated_time")

_FAULT_COLUMNS = (
    "event_id",
    *CONNECTOR,
    "status",
    "error_code",
    "fault_time",
    "day",
    "ingest_ts",
)


def is_fault() -> Column:
    """Check whether a parsed frame reports an error code with a valid timestamp, ignoring its status."""
    reports_error = (
        ~col("error_code").isin("", NO_ERROR) & col("stated_time").isNotNull()
    )
    return coalesce((col("action") == STATUS_NOTIFICATION) & reports_error, lit(False))


def may_be_fault() -> Column:
    """Build a cheap pre-filter on raw payloads. Unicode escapes pass, as they may hide an error code."""
    payload = col("payload")
    has_error_code = payload.rlike(rf'"errorCode"\s*+:(?!\s*+"{NO_ERROR}")')
    return (col("action") == STATUS_NOTIFICATION) & (
        has_error_code | payload.contains("\\u")
    )


def _filter_fault_candidates(events: DataFrame) -> DataFrame:
    return events.filter(may_be_fault())


def _select_fault_reports(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    time_columns = {"fault_time": col("stated_time"), "day": utc_day("stated_time")}
    return (
        parsed.filter(is_fault())
        .withColumns(time_columns)
        .select(*_FAULT_COLUMNS, *extra_columns)
    )


def fault_events(events: DataFrame) -> DataFrame:
    """Return all fault reports as ingested, including replays."""
    return _select_fault_reports(
        with_payload_fields(_filter_fault_candidates(events), *FAULT_FIELDS)
    )


def get_faults_with_digest(events: DataFrame) -> DataFrame:
    """Return all fault reports with a ``digest`` column that identifies duplicates."""
    return _select_fault_reports(
        with_frame_digest(_filter_fault_candidates(events), *FAULT_FIELDS), "digest"
    )


def distinct_faults(events: DataFrame) -> DataFrame:
    """Return deduplicated fault reports."""
    return keep_first_copies(get_faults_with_digest(events))


def count_faults(events: DataFrame) -> DataFrame:
    """Count total and distinct fault reports per connector and day."""
    return (
        get_faults_with_digest(events)
        .groupBy(*CONNECTOR, "day")
        .agg(
            count("*").alias("fault_count"),
            count_distinct("digest").alias("distinct_faults"),
        )
    )


def fault_episodes(events: DataFrame) -> DataFrame:
    """Group a connector's consecutive fault reports into incidents, with the time each one cleared."""
    reports = (
        dedup_frames(filter_by_action(events, STATUS_NOTIFICATION), *FAULT_FIELDS)
        .filter(col("stated_time").isNotNull())
        .select(
            "event_id",
            *CONNECTOR,
            "error_code",
            "stated_time",
            is_fault().alias("is_fault"),
        )
    )
    runs = collapse_runs(reports, CONNECTOR, ["stated_time", "event_id"], "is_fault")
    return runs.filter("is_fault").select(
        "event_id",
        *CONNECTOR,
        "error_code",
        col("stated_time").alias("start_time"),
        col("run_length").alias("reports"),
        col("next_run.stated_time").alias("cleared_time"),
        seconds_between("stated_time", "next_run.stated_time").alias(
            "seconds_to_clear"
        ),
    )


def session_faults(sessions: DataFrame, faults: DataFrame) -> DataFrame:
    """Join completed sessions to faults reported during them on their connector or the whole charger."""
    connector_ids = array_distinct(
        array_compact(array("connector_id", lit(WHOLE_CHARGER_CONNECTOR_ID)))
    )
    session_intervals = sessions.select(
        "start_event_id",
        "charger_id",
        "stop_reason",
        "start_time",
        "end_time",
        explode(connector_ids).alias("connector_id"),
    )
    joined = range_join(
        session_intervals, faults, CONNECTOR, "start_time", "end_time", "fault_time"
    )
    return joined.select(
        "start_event_id",
        col("event_id").alias("fault_event_id"),
        "charger_id",
        "error_code",
        "stop_reason",
        seconds_between("fault_time", "end_time").alias("seconds_before_end"),
    )
