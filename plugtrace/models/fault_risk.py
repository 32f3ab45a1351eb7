"""Estimate the probability that each charger reports a fault on a given day.

Faults come in bursts, and some chargers have more bursts than others. Each charger-day therefore
has two features: the recency of the last fault and the number of preceding days with a fault. The
risk is the fault rate of all earlier charger-days with the same features. It is smoothed towards
the rate of a coarser group, and that towards the fleet rate, with more shrinkage for small groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log2,
    sequence,
    when,
)

from plugtrace.functions.times import SECONDS_PER_DAY, day_number_to_date, period_number
from plugtrace.operators.faults import fault_events
from plugtrace.operators.live import get_lookback_cutoff
from plugtrace.operators.ranges import explode_range
from plugtrace.runtime import settle

SCORED_DAYS = 3
FAULT_HISTORY_DAYS = 14
PRIOR_DAYS = 30

_FEATURE_COLUMNS = ("recency", "frequency")


def score_fault_risk(events: DataFrame, scored_days: int = SCORED_DAYS) -> DataFrame:
    """Score the latest complete ingestion days, each using only the rows ingested before it."""
    charger_days = settle(_build_daily_features(events, scored_days))
    is_scored = col("day_number") == col("scored_day")
    group_counts = charger_days.groupBy("scored_day", *_FEATURE_COLUMNS).agg(
        count_if(~is_scored).alias("days"),
        count_if(~is_scored & col("known")).alias("faults"),
    )
    risk = _smoothed_fault_rate((), lit(0.5), 2)
    for depth in range(1, len(_FEATURE_COLUMNS) + 1):
        risk = _smoothed_fault_rate(_FEATURE_COLUMNS[:depth], risk, PRIOR_DAYS)

    # Safe to broadcast: both features have low cardinality, giving a few dozen rows per scored day.
    model = broadcast(group_counts.withColumn("risk", risk))
    scored = charger_days.filter(is_scored).join(
        model, ["scored_day", *_FEATURE_COLUMNS]
    )
    day = day_number_to_date(col("scored_day"))
    return scored.select("charger_id", day.alias("day"), "faulted", "risk")


def _smoothed_fault_rate(
    feature_columns: tuple[str, ...], prior: Column, prior_weight: int
) -> Column:
    window = Window.partitionBy("scored_day", *feature_columns)
    return (F.sum("faults").over(window) + prior * prior_weight) / (
        F.sum("days").over(window) + prior_weight
    )


def _build_daily_features(events: DataFrame, scored_days: int) -> DataFrame:
    """Build charger-day features up to each scored day, from only the faults ``known`` before it."""
    today = period_number(get_lookback_cutoff(events), SECONDS_PER_DAY)
    ingest_day = period_number("ingest_ts", SECONDS_PER_DAY)
    chargers = (
        events.groupBy("charger_id")
        .agg(F.min(ingest_day).alias("first_day"))
        .withColumn("scored_day", explode(sequence(today - scored_days, today - 1)))
        .filter(col("first_day") < col("scored_day"))
    )
    fault_days = (
        fault_events(events)
        .groupBy(
            "charger_id",
            period_number("fault_time", SECONDS_PER_DAY).alias("day_number"),
        )
        .agg(F.min(ingest_day).alias("reported_day"))
    )
    date_spine = explode_range(
        chargers, col("first_day") - FAULT_HISTORY_DAYS, col("scored_day"), "day_number"
    )
    charger_days = date_spine.join(
        fault_days, ["charger_id", "day_number"], "left"
    ).withColumns(
        {
            "faulted": col("reported_day").isNotNull(),
            "known": coalesce(col("reported_day") < col("scored_day"), lit(False)),
        }
    )
    charger_window = Window.partitionBy("charger_id", "scored_day").orderBy(
        "day_number"
    )
    lookback_window = charger_window.rowsBetween(-FAULT_HISTORY_DAYS, -1)
    day = col("day_number")
    days_since_fault = day - F.max(when(col("known"), day)).over(lookback_window)
    features = charger_days.withColumns(
        {
            # Both features use log2 buckets: 1, 2, 3-4, 5-8 and 9+ days.
            "recency": coalesce(ceil(log2(days_since_fault)), lit(-1)),
            "frequency": coalesce(
                ceil(log2(count_if("known").over(lookback_window))), lit(-1)
            ),
        }
    )
    return features.filter(col("day_number") > col("first_day"))
