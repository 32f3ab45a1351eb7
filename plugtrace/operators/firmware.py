"""Reliability metrics by charger model and firmware version."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
)

from plugtrace.functions.numbers import exact_sum
from plugtrace.operators.faults import distinct_faults
from plugtrace.operators.matching import semi_join
from plugtrace.operators.ordered import (
    scan_preceding,
    nearest_non_null,
    split_skewed_groups,
)
from plugtrace.operators.payloads import filter_by_action, with_payload_fields
from plugtrace.operators.replays import dedup_frames
from plugtrace.protocol import BOOT, START
from plugtrace.runtime import settle
from plugtrace.schemas import ARRIVAL

FIRMWARE_COLUMNS = ("vendor", "model", "firmware")


def _get_first_arrival_times(events: DataFrame) -> DataFrame:
    """Return the arrival time of each charger's first frame, excluding replays.

    The first row to arrive usually has the lowest event id too, so it cannot be a replay. Frames
    are parsed and deduplicated only for the chargers where that does not hold.
    """
    first_arrival = F.min(struct(*ARRIVAL)).alias("first")
    chargers = settle(
        events.groupBy("charger_id").agg(
            first_arrival, F.min("event_id").alias("lowest")
        )
    )
    first_has_min_id = col("first.event_id") == col("lowest")
    deduped = dedup_frames(
        semi_join(events, chargers.filter(~first_has_min_id), ["charger_id"])
    )
    recomputed = deduped.groupBy("charger_id").agg(first_arrival)
    return (
        chargers.filter(first_has_min_id)
        .drop("lowest")
        .union(recomputed)
        .select("charger_id", "first.*")
    )


def firmware_reliability(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate chargers, boots, sessions, energy and faults by vendor, model and firmware.

    Each frame is attributed to its charger's most recent boot, and each session to the boot as of
    its Start. Vendor, model and firmware are null before a charger's first boot.
    """
    starts = filter_by_action(events, START).select("ingest_ts", "event_id")
    boots = with_payload_fields(
        dedup_frames(filter_by_action(events, BOOT)), *FIRMWARE_COLUMNS
    )
    # Only a charger's first frame can add it to a firmware group that no boot or other fact covers.
    sources = {
        "boot": (boots, [struct(*FIRMWARE_COLUMNS).alias("announced")]),
        "fault": (distinct_faults(events), []),
        "heard": (_get_first_arrival_times(events), []),
        "session": (
            sessions.join(starts, col("start_event_id") == col("event_id")),
            ["end_time", "total_energy_kwh"],
        ),
    }
    fact_dfs = [
        df.select("charger_id", *ARRIVAL, lit(kind).alias("kind"), *extra_columns)
        for kind, (df, extra_columns) in sources.items()
    ]
    facts = settle(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs)
    )

    keys = ["charger_id"]
    order_by = [*ARRIVAL, "kind"]
    kind = col("kind")
    blocks = split_skewed_groups(facts, keys, order_by)
    forward_filled = scan_preceding(
        blocks, keys, order_by, last=nearest_non_null(col("announced"))
    )
    firmware_info = coalesce("announced", "last")
    is_session = kind == "session"
    totals = forward_filled.groupBy(
        *[firmware_info[name].alias(name) for name in FIRMWARE_COLUMNS]
    ).agg(
        count_distinct("charger_id").alias("chargers"),
        count_if(kind == "boot").alias("boots"),
        count_if(is_session).alias("sessions"),
        count_if(is_session & col("end_time").isNull()).alias("unclosed_sessions"),
        exact_sum("total_energy_kwh").alias("energy_kwh"),
        count_if(kind == "fault").alias("faults"),
    )
    fault_rate = try_divide(100 * col("faults"), "sessions")
    return totals.withColumn("faults_per_100_sessions", fault_rate)
