"""Connector status intervals and the transition and availability metrics derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from plugtrace.functions.numbers import exact_mean, exact_sum
from plugtrace.functions.times import (
    SECONDS_PER_DAY,
    last_period_before,
    day_number_to_date,
    period_number,
    seconds_between,
    seconds_in_period,
)
from plugtrace.operators.ordered import collapse_runs
from plugtrace.operators.payloads import filter_by_action, extract_payload_times
from plugtrace.operators.ranges import explode_range
from plugtrace.operators.replays import dedup_frames
from plugtrace.protocol import DOWN_STATES, STATUS_NOTIFICATION
from plugtrace.schemas import CONNECTOR


def status_intervals(events: DataFrame) -> DataFrame:
    """Return one row per connector status interval. The current interval has a null ``to_time``."""
    notifications = filter_by_action(events, STATUS_NOTIFICATION)
    reports = (
        dedup_frames(notifications, "connector_id", "status", "payload_time")
        .select(
            "event_id", *CONNECTOR, "status", col("payload_time").alias("from_time")
        )
        .dropna(subset=["status", "from_time"])
    )
    return collapse_runs(
        reports, CONNECTOR, ["from_time", "event_id"], "status"
    ).select(
        *reports.columns,
        col("next_run.from_time").alias("to_time"),
        col("next_run.status").alias("next_status"),
        col("run_length").alias("notifications"),
    )


def status_transitions(intervals: DataFrame) -> DataFrame:
    """Compute the count, share and mean dwell time for each status transition."""
    transitions = (
        intervals.filter(col("next_status").isNotNull())
        .groupBy("status", "next_status")
        .agg(
            count("*").alias("transitions"),
            exact_mean(seconds_between("from_time", "to_time")).alias("mean_seconds"),
        )
    )
    status_totals = transitions.groupBy("status").agg(
        F.sum("transitions").alias("departures")
    )
    return transitions.join(status_totals, "status").select(
        "status",
        "next_status",
        "transitions",
        (col("transitions") / col("departures")).alias("share"),
        "mean_seconds",
    )


def latest_payload_time(events: DataFrame) -> Column:
    """Return the maximum payload timestamp as a scalar subquery."""
    return extract_payload_times(events).agg(F.max("payload_time")).scalar()


def connector_availability(intervals: DataFrame, end_time: Column) -> DataFrame:
    """Compute known time, downtime and availability per connector and day.

    Open intervals are closed at ``end_time``.
    """
    closed = intervals.select(
        *CONNECTOR,
        "status",
        "from_time",
        coalesce("to_time", end_time).alias("to_time"),
    ).filter(col("from_time") < col("to_time"))
    daily_intervals = explode_range(
        closed,
        period_number("from_time", SECONDS_PER_DAY),
        last_period_before("to_time", SECONDS_PER_DAY),
        "day_number",
    )
    seconds = seconds_in_period(
        "from_time", "to_time", col("day_number"), SECONDS_PER_DAY
    )
    known_seconds = col("known_seconds")
    down_seconds = col("down_seconds")
    return (
        daily_intervals.groupBy(
            *CONNECTOR, day_number_to_date(col("day_number")).alias("day")
        )
        .agg(
            exact_sum(seconds).alias("known_seconds"),
            exact_sum(when(col("status").isin(*DOWN_STATES), seconds)).alias(
                "down_seconds"
            ),
        )
        .withColumn(
            "availability_pct", 100 * (known_seconds - down_seconds) / known_seconds
        )
    )
