"""Estimate distinct chargers and frames over any period from small, mergeable daily sketches."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from plugtrace.operators.fleet import explode_periods
from plugtrace.operators.replays import with_frame_digest
from plugtrace.plans.archive import with_ingest_day
from plugtrace.sources.warehouse import Warehouse

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14


def build_daily_sketches(
    warehouse: Warehouse, events: DataFrame, days: Collection[date] | None = None
) -> None:
    """Write one row of sketches per ingestion day with events, optionally limited to ``days``."""
    selected_events = warehouse.sketches.within(with_ingest_day(events), days)
    sketches = (
        with_frame_digest(selected_events)
        .groupBy("ingest_day")
        .agg(
            count("*").alias("landed"),
            # Hash first, because HLL sketches ignore empty strings.
            hll_sketch_agg(xxhash64("charger_id"), _REGISTER_BITS).alias("chargers"),
            hll_sketch_agg("digest", _REGISTER_BITS).alias("frames"),
        )
    )
    warehouse.sketches.write(sketches, regroup=False)


def estimate_distinct_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows exactly and estimate distinct chargers and frames by day, by month and overall."""
    return (
        explode_periods(warehouse.sketches.read(), "ingest_day", overall=lit("all"))
        .groupBy("grain", "period")
        .agg(
            F.sum("landed").alias("landed"),
            hll_sketch_estimate(hll_union_agg("chargers")).alias("chargers"),
            hll_sketch_estimate(hll_union_agg("frames")).alias("distinct_frames"),
        )
    )
