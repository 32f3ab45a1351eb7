"""Build charging sessions and their meter readings from sessionized frames."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    try_divide,
    when,
)

from plugtrace.functions.aggregates import first_filled, last_filled
from plugtrace.functions.evaluation import reusable
from plugtrace.functions.numbers import exact_difference, exact_sum
from plugtrace.functions.times import (
    SECONDS_PER_HOUR,
    format_time,
    seconds_between,
    add_seconds,
    utc_day,
)
from plugtrace.operators.matching import semi_join
from plugtrace.operators.payloads import (
    CURVE_MEASURES,
    event_time,
    filter_by_action,
    extract_payload_times,
    sample_time,
)
from plugtrace.operators.sites import with_sites
from plugtrace.operators.tracing import (
    SESSION_ACTIONS,
    distinct_session_frames,
    sessionize_frames,
)
from plugtrace.protocol import METER_VALUES, STOP
from plugtrace.schemas import ARRIVAL, CONNECTOR, SESSIONS, column_names

ACTIVE_TIMEOUT_SECONDS = 3_600
COMPLETED = "completed"
ACTIVE = "active"
INCOMPLETE = "incomplete"


@reusable
def session_id() -> Column:
    """Build the readable id ``charger|connector|start``. Two distinct Starts can share an id."""
    connector = coalesce(col("connector_id").cast("string"), lit("None"))
    return concat_ws("|", "charger_id", connector, format_time("start_time"))


def latest_data_time() -> Column:
    """Aggregate to the latest payload time, falling back to the latest ingestion time."""
    return coalesce(F.max("payload_time"), F.max("ingest_ts"))


def data_clock(events: DataFrame, session_frames: DataFrame | None = None) -> Column:
    """Return the latest data time as a scalar subquery, used as "now" for reproducible rebuilds.

    Pass the ``session_frames`` of the same events to avoid reparsing their large payloads.
    """
    if session_frames is None:
        payload_times = extract_payload_times(events)
    else:
        action = col("action")
        non_session_events = events.filter(
            action.isNull() | ~action.isin(*SESSION_ACTIONS)
        )
        payload_times = extract_payload_times(non_session_events).unionByName(
            session_frames.select("payload_time")
        )
    timestamps = payload_times.unionByName(
        events.select("ingest_ts"), allowMissingColumns=True
    )
    return timestamps.agg(latest_data_time()).scalar()


def session_status(
    as_of_time: Column, active_seconds: float = ACTIVE_TIMEOUT_SECONDS
) -> Column:
    """Classify a session as completed if stopped, active if recently started, or else incomplete."""
    return (
        when(col("end_time").isNotNull(), COMPLETED)
        .when(col("start_time") >= add_seconds(as_of_time, -active_seconds), ACTIVE)
        .otherwise(INCOMPLETE)
    )


def get_status_updates(
    sessions: DataFrame,
    as_of_time: Column,
    active_seconds: float = ACTIVE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return the sessions whose status is stale at ``as_of_time``, with the status updated."""
    new_status = session_status(as_of_time, active_seconds)
    # This predicate is implied by the status comparison below, but enables data skipping.
    may_be_stale = (col("status") == ACTIVE) | (
        col("start_time") >= add_seconds(as_of_time, -active_seconds)
    )
    return sessions.filter(may_be_stale & (col("status") != new_status)).withColumn(
        "status", new_status
    )


def to_partial_aggregates(frames: DataFrame) -> DataFrame:
    """Add the per-frame partial aggregate columns that ``merge_partial_aggregates`` expects."""
    is_stop = col("action") == STOP
    is_meter = col("action") == METER_VALUES
    power = when(is_meter, col("power_kw"))
    register = when(is_meter, col("energy_register_kwh"))
    return frames.withColumns(
        {
            "event_count": lit(1).cast("bigint"),
            "power_count": power.isNotNull().cast("bigint"),
            "power_sum": power,
            "peak_power": power,
            "first_register": register,
            "last_register": register,
            "end_time": when(is_stop, event_time()),
            "stop_reason": when(is_stop, col("reason")),
        }
    )


def merge_partial_aggregates(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial aggregates into one row per session, which can be merged with later partials."""
    return (
        partials.filter(col("start_event_id").isNotNull())
        .groupBy(*CONNECTOR, "start_event_id", "start_time")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("power_count").alias("power_count"),
            exact_sum("power_sum").alias("power_sum"),
            F.max("peak_power").alias("peak_power"),
            first_filled("first_register", ARRIVAL).alias("first_register"),
            last_filled("last_register", ARRIVAL).alias("last_register"),
            F.max("end_time").alias("end_time"),
            F.max("stop_reason").alias("stop_reason"),
            *extra_aggs,
        )
    )


def metered_energy(first_reading: Column, last_reading: Column) -> Column:
    """Return the energy register delta: 0 if it decreased, or null if there are no readings."""
    return when(
        first_reading.isNotNull(),
        greatest(exact_difference(last_reading, first_reading), lit(0.0)),
    )


def finalize_sessions(
    aggregates: DataFrame,
    as_of_time: Column,
    sites: DataFrame | None = None,
    active_seconds: float = ACTIVE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Convert merged partial aggregates into session rows.

    Energy is the register delta. Without register readings it falls back to mean power times
    duration, which is only available for completed sessions.
    """
    duration = seconds_between("start_time", "end_time")
    avg_power = coalesce(try_divide("power_sum", "power_count"), lit(0.0))
    metered_kwh = metered_energy(col("first_register"), col("last_register"))
    sessions = aggregates.withColumns(
        {
            "session_id": session_id(),
            "status": session_status(as_of_time, active_seconds),
            "duration": duration,
            "total_energy_kwh": coalesce(
                metered_kwh, avg_power * duration / SECONDS_PER_HOUR + 0.0
            ),
            "avg_power": avg_power,
            "peak_power": coalesce("peak_power", lit(0.0)),
            "day": utc_day("start_time"),
        }
    )
    return with_sites(sessions, sites).select(*column_names(SESSIONS))


def summarize_sessions(
    sessionized: DataFrame,
    as_of_time: Column,
    sites: DataFrame | None = None,
    active_seconds: float = ACTIVE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Aggregate sessionized frames into one row per session, with its status at ``as_of_time``."""
    return finalize_sessions(
        merge_partial_aggregates(to_partial_aggregates(sessionized)),
        as_of_time,
        sites,
        active_seconds,
    )


def reconstruct_sessions(
    events: DataFrame,
    sites: DataFrame | None = None,
    now: datetime | None = None,
    active_seconds: float = ACTIVE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Build one row per session from raw events. ``now`` defaults to their ``data_clock``."""
    frames = distinct_session_frames(events)
    as_of_time = data_clock(events, frames) if now is None else lit(now)
    return summarize_sessions(
        sessionize_frames(frames), as_of_time, sites, active_seconds
    )


def extract_session_readings(sessionized: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per meter frame in a session, with ``day`` set to the session's start date."""
    frames = filter_by_action(sessionized, METER_VALUES).filter(
        col("start_event_id").isNotNull()
    )
    return frames.select(
        "event_id",
        session_id().alias("session_id"),
        *CONNECTOR,
        sample_time().alias("timestamp"),
        *CURVE_MEASURES,
        utc_day("start_time").alias("day"),
        *extra_columns,
    )


def filter_readings_by_sessions(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep the readings that belong to one of the given sessions."""
    return semi_join(readings, sessions, ["session_id"])
