"""Build the derived tables from the archive: sessions, their readings and daily statistics.

``days`` are session start days. A session's frames can come from any ingestion day, so all Starts
and Stops are sessionized, but only the meter frames that the selected sessions may need are parsed.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from plugtrace.functions.times import add_seconds, utc_day
from plugtrace.operators.audit import diff_sessions
from plugtrace.operators.faults import distinct_faults
from plugtrace.operators.fleet import compute_daily_stats
from plugtrace.operators.sessions import (
    ACTIVE_TIMEOUT_SECONDS,
    data_clock,
    filter_readings_by_sessions,
    reconstruct_sessions,
    get_status_updates,
    extract_session_readings,
    summarize_sessions,
)
from plugtrace.operators.tracing import distinct_session_frames, sessionize_frames
from plugtrace.runtime import settle
from plugtrace.sources.tables import Table
from plugtrace.sources.warehouse import Warehouse

LOOKBACK_DAYS = 3

Days = Collection[date] | None


def _get_status_clock(events: DataFrame, frames: DataFrame, days: Days) -> Column:
    """Return a reference time that gives sessions on ``days`` the same status as ``data_clock``.

    Once those sessions are past the active timeout, the exact time no longer matters, so meter
    frames excluded from ``frames`` don't need to be parsed for their timestamps.
    """
    if days is None:
        return data_clock(events, frames)
    latest_time = F.max("payload_time")
    last_day = lit(max(days, default=date.min).isoformat()).cast("date")
    is_past_timeout = frames.agg(
        utc_day(add_seconds(latest_time, -ACTIVE_TIMEOUT_SECONDS)) > last_day
    ).first()[0]
    return frames.agg(latest_time).scalar() if is_past_timeout else data_clock(events)


def build_sessions(
    warehouse: Warehouse,
    events: DataFrame,
    sites: DataFrame | None = None,
    days: Days = None,
) -> None:
    """Rebuild sessions for ``days`` (default: all). Requested days with no sessions are cleared."""
    frames = distinct_session_frames(events, days=days)
    sessions = summarize_sessions(
        sessionize_frames(frames), _get_status_clock(events, frames, days), sites
    )
    warehouse.sessions.rebuild(sessions, days)


def build_readings(warehouse: Warehouse, events: DataFrame, days: Days = None) -> None:
    """Rebuild readings for sessions that started on ``days`` (default: all)."""
    sessionized = sessionize_frames(distinct_session_frames(events, days=days))
    warehouse.readings.rebuild(extract_session_readings(sessionized), days)


def build_sessions_and_readings(
    warehouse: Warehouse,
    events: DataFrame,
    sites: DataFrame | None = None,
    days: Days = None,
) -> None:
    """Rebuild the sessions and readings tables in a single pass over the payloads."""
    frames = distinct_session_frames(events, days=days)
    sessionized = settle(sessionize_frames(frames))
    clock = _get_status_clock(events, frames, days)
    warehouse.sessions.rebuild(summarize_sessions(sessionized, clock, sites), days)
    warehouse.readings.rebuild(extract_session_readings(sessionized), days)


def build_daily_stats(
    warehouse: Warehouse,
    events: DataFrame,
    sites: DataFrame | None = None,
    days: Days = None,
) -> None:
    """Rebuild daily statistics for ``days`` (default: all) from stored sessions and raw events."""
    sessions = warehouse.sessions.read(days)
    warehouse.daily.rebuild(
        compute_daily_stats(sessions, distinct_faults(events), sites), days
    )


def build_all(
    warehouse: Warehouse, sites: DataFrame | None = None, days: Days = None
) -> None:
    """Build all three derived tables from the stored archive."""
    events = warehouse.archive.read()
    build_sessions_and_readings(warehouse, events, sites, days)
    build_daily_stats(warehouse, events, sites, days)


def audit_sessions(
    archive: Table, sessions: Table, sites: DataFrame | None = None
) -> DataFrame:
    """Diff the stored sessions against a full rebuild from the archive, without modifying them."""
    return diff_sessions(sessions.read(), reconstruct_sessions(archive.read(), sites))


def replace_readings(table: Table, sessions: DataFrame, readings: DataFrame) -> None:
    """Replace the stored readings of ``sessions`` with their rows in ``readings``, even if none."""
    session_keys = settle(sessions.select("day", "session_id").distinct())
    table.upsert(
        filter_readings_by_sessions(readings, session_keys),
        ["session_id"],
        remove=session_keys,
    )


def refresh_with_lookback(
    warehouse: Warehouse,
    sites: DataFrame | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Upsert sessions from only the latest ``lookback_days`` ingestion days, at a fixed cost.

    The result is approximate. A session whose Start landed before the lookback window misses its
    late-arriving frames, and a replayed meter frame or Stop from before the window is treated as
    new. A replayed Start from before the window is detected by its session id and ignored.
    """
    latest_day = max(warehouse.archive.stored_partitions(), default=None)
    if latest_day is None:
        return
    events = warehouse.archive.read(
        [latest_day - timedelta(days=n) for n in range(lookback_days)]
    )
    frames = distinct_session_frames(events)
    clock = data_clock(events, frames)
    recent = settle(summarize_sessions(sessionize_frames(frames), clock, sites))

    existing = warehouse.sessions.read(warehouse.sessions.partitions_of(recent))
    older_session_ids = (
        existing.join(recent, "start_event_id", "left_anti")
        .select("session_id")
        .distinct()
    )
    deduplicated = recent.join(older_session_ids, "session_id", "left_anti")
    status_updates = get_status_updates(warehouse.sessions.read(), clock)
    upserts = deduplicated.unionByName(
        status_updates.join(deduplicated, "start_event_id", "left_anti")
    )
    warehouse.sessions.upsert(upserts, ["start_event_id"])
