"""Live fleet status, derived from the most recently ingested frames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from plugtrace.functions.aggregates import last_filled
from plugtrace.functions.numbers import round_half_even
from plugtrace.functions.payload import may_have_member
from plugtrace.functions.times import seconds_between, add_seconds, utc_day
from plugtrace.operators.payloads import filter_by_action, with_payload_fields
from plugtrace.operators.replays import with_frame_digest
from plugtrace.operators.sessions import (
    ACTIVE,
    ACTIVE_TIMEOUT_SECONDS,
    latest_data_time,
    reconstruct_sessions,
    summarize_sessions,
)
from plugtrace.operators.tracing import (
    SESSION_ACTIONS,
    SESSION_FIELDS,
    sessionize_hashed_frames,
)
from plugtrace.protocol import METER_VALUES
from plugtrace.runtime import settle
from plugtrace.schemas import ARRIVAL, EVENT_COLUMNS

LIVE_WINDOW_MINUTES = 60

_LIVE_MEASURES = ("power_kw", "soc_pct")


def filter_latest_partition(events: DataFrame) -> DataFrame:
    """Return the latest day partition, found without reading data columns, or all events if unpartitioned."""
    if "ingest_day" not in events.columns:
        return events
    latest_day = events.agg(F.max("ingest_day").cast("string")).first()[0]
    return events.filter(col("ingest_day") == lit(latest_day).cast("date"))


def get_lookback_cutoff(events: DataFrame, minutes: float = 0) -> Column:
    """Return the timestamp ``minutes`` before the latest ``ingest_ts``, or null if there are no events.

    It is computed eagerly, so it can be pushed down to scans as a literal to skip older data.
    """
    max_ingest_micros = (
        filter_latest_partition(events).agg(unix_micros(F.max("ingest_ts"))).first()[0]
    )
    return add_seconds(
        timestamp_micros(lit(max_ingest_micros).cast("bigint")), -minutes * 60
    )


def filter_ingested_since(events: DataFrame, cutoff: Column) -> DataFrame:
    """Return events ingested at or after ``cutoff``, pruning earlier day partitions if present."""
    if "ingest_day" in events.columns:
        events = events.filter(col("ingest_day") >= utc_day(cutoff))
    return events.filter(col("ingest_ts") >= cutoff).select(*EVENT_COLUMNS)


def filter_live_window(
    events: DataFrame, minutes: float = LIVE_WINDOW_MINUTES
) -> DataFrame:
    """Return the live window: events ingested within ``minutes`` of the latest one."""
    return filter_ingested_since(events, get_lookback_cutoff(events, minutes))


def live_sessions(
    events: DataFrame,
    sites: DataFrame | None = None,
    window_minutes: float = LIVE_WINDOW_MINUTES,
    active_seconds: float = ACTIVE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Reconstruct sessions using only the frames in the live window."""
    live_events = filter_live_window(events, window_minutes)
    return reconstruct_sessions(live_events, sites, active_seconds=active_seconds)


def _aggregate_latest_readings(frames: DataFrame) -> DataFrame:
    is_meter = col("action") == METER_VALUES
    return (
        frames.withColumns({name: when(is_meter, col(name)) for name in _LIVE_MEASURES})
        .groupBy("charger_id")
        .agg(
            *[last_filled(name, ARRIVAL).alias(name) for name in _LIVE_MEASURES],
            F.max("ingest_ts").alias("last_seen"),
        )
    )


def get_latest_readings(events: DataFrame) -> DataFrame:
    """Return each charger's last known power and state of charge, and its last-seen time.

    This is a single aggregation, so ``events`` may be a streaming DataFrame.
    """
    meter_payload = when(col("action") == METER_VALUES, col("payload"))
    return _aggregate_latest_readings(
        with_payload_fields(
            events.withColumn("payload", meter_payload), *_LIVE_MEASURES
        )
    )


def _parse_window(live_events: DataFrame) -> DataFrame:
    """Parse the live window once, for reuse by the data clock, sessions and readings."""
    may_have_relevant_fields = may_have_member(
        "transactionId", "timestamp", "currentTime"
    )
    payload = when(
        col("action").isin(*SESSION_ACTIONS) | may_have_relevant_fields, col("payload")
    )
    parsed = with_frame_digest(
        live_events.withColumn("payload", payload), *SESSION_FIELDS
    )
    return settle(parsed.drop("msg_type", "payload"))


def _active_sessions(
    parsed: DataFrame, data_clock: Column, active_seconds: float
) -> DataFrame:
    sessions = summarize_sessions(
        sessionize_hashed_frames(parsed), data_clock, active_seconds=active_seconds
    )
    return sessions.filter(col("status") == ACTIVE)


def build_live_overview(
    live_events: DataFrame,
    chargers: Sequence[str] | None = None,
    active_seconds: float = ACTIVE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return one row per active session in the live window, plus one per charger without one.

    Filtering by ``chargers`` changes no values: the data clock is still computed across the fleet.
    """
    parsed = _parse_window(live_events)
    data_clock = parsed.agg(latest_data_time()).scalar()
    if chargers is not None:
        parsed = parsed.filter(col("charger_id").isin(list(chargers)))
    active = _active_sessions(parsed, data_clock, active_seconds)
    in_session = col("start_event_id").isNotNull()
    elapsed_seconds = seconds_between("start_time", data_clock).cast("bigint")
    return (
        _aggregate_latest_readings(parsed)
        .join(active, "charger_id", "left")
        .select(
            "charger_id",
            "start_event_id",
            in_session.alias("in_session"),
            when(in_session, col("power_kw")).alias("current_power_kw"),
            round_half_even(col("total_energy_kwh"), 2).alias("energy_kwh_so_far"),
            round_half_even(elapsed_seconds / 60, 1).alias("session_minutes"),
            when(in_session, col("soc_pct")).alias("soc_pct"),
            "last_seen",
        )
    )


def charger_overview(
    events: DataFrame,
    window_minutes: float = LIVE_WINDOW_MINUTES,
    chargers: Sequence[str] | None = None,
    active_seconds: float = ACTIVE_TIMEOUT_SECONDS,
) -> DataFrame:
    """List recently seen chargers with their session state, power, state of charge and energy so far."""
    return build_live_overview(
        filter_live_window(events, window_minutes), chargers, active_seconds
    )


def live_totals(
    events: DataFrame,
    window_minutes: float = LIVE_WINDOW_MINUTES,
    active_seconds: float = ACTIVE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return summary metrics for the live window as a single row."""
    window_start = get_lookback_cutoff(events, window_minutes)
    parsed = _parse_window(filter_ingested_since(events, window_start))
    data_clock = parsed.agg(latest_data_time()).scalar()
    active_charger_count = _active_sessions(parsed, data_clock, active_seconds).agg(
        count_distinct("charger_id")
    )
    traffic = parsed.agg(
        count("*").alias("frames"), count_distinct("charger_id").alias("chargers_seen")
    )
    return traffic.select(
        window_start.alias("window_start"),
        data_clock.alias("data_clock"),
        "frames",
        "chargers_seen",
        active_charger_count.scalar().alias("chargers_in_session"),
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the frame with the highest event id for each charger."""
    # Spark also applies this limit before the shuffle, so each task shuffles one row per charger.
    newest_first = Window.partitionBy("charger_id").orderBy(desc("event_id"))
    ranked = events.select(*EVENT_COLUMNS, row_number().over(newest_first).alias("age"))
    return ranked.filter("age = 1").drop("age")


def get_latest_meter_values(events: DataFrame) -> DataFrame:
    """Return the MeterValues frame with the highest event id for each charger."""
    latest = get_latest_events(filter_by_action(events, METER_VALUES))
    return latest.select("charger_id", "event_id", "payload", "ingest_ts")
