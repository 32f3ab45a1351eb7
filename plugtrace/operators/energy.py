"""Metered energy checks, and fallbacks for unreliable Starts, Stops or register readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from plugtrace.functions.aggregates import first_filled, last_filled
from plugtrace.functions.numbers import exact_difference, exact_mean, exact_sum
from plugtrace.functions.times import (
    SECONDS_PER_HOUR,
    period_number,
    seconds_between,
    utc_day,
)
from plugtrace.operators.ordered import (
    scan_following,
    scan_preceding,
    nearest_non_null,
    split_skewed_groups,
)
from plugtrace.operators.payloads import (
    call_time,
    filter_by_action,
    sample_time,
    with_payload_fields,
)
from plugtrace.operators.replays import dedup_frames
from plugtrace.operators.sessions import (
    to_partial_aggregates,
    merge_partial_aggregates,
    metered_energy,
)
from plugtrace.protocol import METER_VALUES, NOT_CHARGING_STATES, STATUS_NOTIFICATION
from plugtrace.runtime import settle
from plugtrace.schemas import ARRIVAL, CONNECTOR

_REGISTER_COLUMN = "energy_register_kwh"
_SAMPLE_FIELDS = ("connector_id", "payload_time", "meter_time", "power_kw")
_SAMPLE_ORDER = ("sample_time", "event_id")


def _distinct_samples(events: DataFrame) -> DataFrame:
    frames = dedup_frames(
        filter_by_action(events, METER_VALUES), *_SAMPLE_FIELDS, _REGISTER_COLUMN
    )
    return frames.select(
        "event_id",
        *CONNECTOR,
        sample_time().alias("sample_time"),
        "power_kw",
        _REGISTER_COLUMN,
    )


def estimate_energy(events: DataFrame, max_samples: int = 60) -> DataFrame:
    """Estimate energy as mean power times duration over each connector's first ``max_samples`` samples."""
    # Spark also applies this limit before the shuffle, so a high-volume connector shuffles few rows.
    earliest_first = Window.partitionBy(*CONNECTOR).orderBy("time", "event_id")
    return (
        with_payload_fields(filter_by_action(events, METER_VALUES), *_SAMPLE_FIELDS)
        .select("event_id", *CONNECTOR, "power_kw", call_time().alias("time"))
        .dropna(subset=["power_kw", "time"])
        .withColumn("sample_no", row_number().over(earliest_first))
        .filter(col("sample_no") <= max_samples)
        .groupBy(*CONNECTOR)
        .agg(
            count("*").alias("samples"),
            (seconds_between(F.min("time"), F.max("time")) / SECONDS_PER_HOUR).alias(
                "duration_hours"
            ),
            exact_mean("power_kw").alias("avg_power_kw"),
        )
        .withColumn("estimated_kwh", col("avg_power_kw") * col("duration_hours"))
    )


def energy_cross_check(sessionized: DataFrame) -> DataFrame:
    """Compute each completed session's energy from the register, mean power and power integral."""
    keys = ["start_event_id"]
    frames = sessionized.filter(col("start_event_id").isNotNull())
    blocks = split_skewed_groups(
        settle(frames.withColumn("sample_time", sample_time())), keys, _SAMPLE_ORDER
    )
    has_power = col("power_count") > 0
    previous_sample = nearest_non_null(
        when(has_power, struct("sample_time", "power_kw"))
    )
    paired = scan_preceding(
        to_partial_aggregates(blocks), keys, _SAMPLE_ORDER, previous=previous_sample
    )

    interval_hours = (
        seconds_between("previous.sample_time", "sample_time") / SECONDS_PER_HOUR
    )
    interval_avg_power = (col("power_kw") + col("previous.power_kw")) / 2
    trapezoid_area = when(has_power, interval_avg_power * interval_hours)
    sessions = merge_partial_aggregates(
        paired,
        count("first_register").alias("registers"),
        exact_sum(trapezoid_area).alias("area"),
    ).filter(col("end_time").isNotNull())

    register_delta = exact_difference(col("last_register"), col("first_register"))
    metered_kwh = when(col("registers") >= 2, register_delta)
    duration_hours = seconds_between("start_time", "end_time") / SECONDS_PER_HOUR
    estimated_kwh = try_divide("power_sum", "power_count") * duration_hours + 0.0
    return sessions.select(
        "start_event_id",
        "charger_id",
        metered_kwh.alias("register_kwh"),
        estimated_kwh.alias("mean_power_kwh"),
        when(col("power_count") >= 2, col("area")).alias("integral_kwh"),
        when(metered_kwh > 0, estimated_kwh / metered_kwh).alias("estimate_ratio"),
    )


def register_resets(events: DataFrame) -> DataFrame:
    """Return the readings where a connector's lifetime energy register decreased."""
    readings = (
        _distinct_samples(events).drop("power_kw").dropna(subset=[_REGISTER_COLUMN])
    )
    blocks = split_skewed_groups(settle(readings), CONNECTOR, _SAMPLE_ORDER)
    previous = nearest_non_null(
        struct("sample_time", col(_REGISTER_COLUMN).alias("kwh"))
    )
    return (
        scan_preceding(blocks, CONNECTOR, _SAMPLE_ORDER, previous=previous)
        .filter(col(_REGISTER_COLUMN) < col("previous.kwh"))
        .select(
            "event_id",
            *CONNECTOR,
            col("previous.sample_time").alias("previous_time"),
            "sample_time",
            col("previous.kwh").alias("previous_kwh"),
            col(_REGISTER_COLUMN).alias("register_kwh"),
        )
    )


def meter_balance(sessionized: DataFrame) -> DataFrame:
    """Sum metered energy per connector and day, split into in-session, between-session and sessionless.

    Deltas are taken between consecutive readings in arrival order, dated by the second one's sample time.
    A delta is sessionless if either reading has no session. Negative deltas only count toward ``falls``.
    """
    session_key = col("start_event_id")
    readings = filter_by_action(sessionized, METER_VALUES).filter(
        col("connector_id") > 0
    )
    readings = readings.dropna(subset=_REGISTER_COLUMN).select(
        *CONNECTOR,
        *ARRIVAL,
        session_key,
        _REGISTER_COLUMN,
        utc_day(sample_time()).alias("day"),
    )
    blocks = split_skewed_groups(settle(readings), CONNECTOR, ARRIVAL)
    paired = scan_preceding(
        blocks,
        CONNECTOR,
        ARRIVAL,
        previous=nearest_non_null(struct(session_key, _REGISTER_COLUMN)),
    )
    delta = exact_difference(col(_REGISTER_COLUMN), col("previous")[_REGISTER_COLUMN])
    is_same_session = session_key == col("previous.start_event_id")
    categories = {
        "metered_kwh": lit(True),
        "in_session_kwh": is_same_session,
        "between_sessions_kwh": ~is_same_session,
        "sessionless_kwh": is_same_session.isNull(),
    }
    positive_deltas = [
        when((delta > 0) & condition, delta).alias(name)
        for name, condition in categories.items()
    ]
    return (
        paired.filter(col("previous").isNotNull())
        .select(*CONNECTOR, "day", (delta < 0).alias("falls"), *positive_deltas)
        .groupBy(*CONNECTOR, "day")
        .agg(
            *[exact_sum(name).alias(name) for name in categories],
            count_if("falls").alias("falls"),
        )
    )


def gap_sessions(events: DataFrame, gap_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Sessionize using meter frames only: a gap longer than ``gap_seconds`` starts a new session."""
    # A time bucket of gap_seconds cannot contain a longer gap, so pre-aggregate each to one row. The
    # window partitions below are then bounded by the time range, regardless of frame volume.
    buckets = (
        _distinct_samples(events)
        .groupBy(*CONNECTOR, period_number("sample_time", gap_seconds))
        .agg(
            F.min("sample_time").alias("start_time"),
            F.max("sample_time").alias("end_time"),
            count("*").alias("frames"),
            F.max("power_kw").alias("peak_power"),
            first_filled(_REGISTER_COLUMN, _SAMPLE_ORDER).alias("first_kwh"),
            last_filled(_REGISTER_COLUMN, _SAMPLE_ORDER).alias("last_kwh"),
        )
    )
    order_by = ["start_time"]
    connector_window = Window.partitionBy(*CONNECTOR).orderBy(*order_by)
    gap = seconds_between(lag("end_time").over(connector_window), "start_time")
    energy = metered_energy(
        first_filled("first_kwh", order_by), last_filled("last_kwh", order_by)
    )
    return (
        buckets.withColumn("follows_gap", gap > gap_seconds)
        .withColumn("episode", count_if("follows_gap").over(connector_window))
        .groupBy(*CONNECTOR, "episode")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("frames").alias("frames"),
            F.max("peak_power").alias("peak_power"),
            energy.alias("energy_kwh"),
        )
        .drop("episode")
    )


def inferred_session_ends(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Infer end times for sessions without a Stop from the next idle status or the next Start."""
    # Tie-break order: a status sorts before a Start, and neither ends a session starting at the same time.
    status_role, next_start_role, unclosed_role = range(3)
    notifications = filter_by_action(events, STATUS_NOTIFICATION)
    idle_statuses = (
        with_payload_fields(notifications, "connector_id", "status", "payload_time")
        .filter(
            col("status").isin(*NOT_CHARGING_STATES) & col("payload_time").isNotNull()
        )
        .select("event_id", *CONNECTOR, col("payload_time").alias("time"))
        .withColumn("role", lit(status_role))
    )
    roles = array(lit(next_start_role), when(col("end_time").isNull(), unclosed_role))
    starts = sessions.select(
        col("start_event_id").alias("event_id"),
        *CONNECTOR,
        col("start_time").alias("time"),
        explode(array_compact(roles)).alias("role"),
    )

    order_by = ["time", "role", "event_id"]
    blocks = split_skewed_groups(
        settle(idle_statuses.unionByName(starts)), CONNECTOR, order_by
    )
    source = (
        when(col("role") == status_role, "status")
        .otherwise("next_start")
        .alias("source")
    )
    end_event = nearest_non_null(
        when(col("role") != unclosed_role, struct("time", source))
    )
    return (
        scan_following(blocks, CONNECTOR, order_by, evidence=end_event)
        .filter(col("role") == unclosed_role)
        .select(
            col("event_id").alias("start_event_id"),
            *CONNECTOR,
            col("time").alias("start_time"),
            col("evidence.time").alias("inferred_end"),
            col("evidence.source").alias("end_source"),
            seconds_between("time", "evidence.time").alias("inferred_duration"),
        )
    )
