"""Predict charging power at each state of charge (SoC) to detect chargers that underdeliver.

Expected power is the fleet's mean power in the SoC bin, multiplied by one factor for the offered
power and one for the charger. Each factor is fitted to the residual of the previous ones and is
shrunk towards 1, with more shrinkage when it is based on fewer readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    floor,
    greatest,
    least,
    lit,
    rint,
    try_divide,
)

from plugtrace.functions.numbers import exact_sum
from plugtrace.runtime import broadcast_if_small, settle

HELD_OUT_DAYS = 3
SOC_BIN_PERCENT = 2
# Smoothing pseudo-count: each factor is fitted as if it had this many extra readings with ratio 1.
PRIOR_READINGS = 20

_FEATURE_COLUMNS = ("band", "offer", "charger_id")


def _with_features(readings: DataFrame) -> DataFrame:
    clamped_soc = least(greatest("soc_pct", lit(0.0)), lit(100.0))
    offered_kw = coalesce(rint(col("power_offered_w") / 1000), lit(-1.0))
    return readings.withColumns(
        {"band": floor(clamped_soc / SOC_BIN_PERCENT), "offer": offered_kw}
    )


def predict_power(training: DataFrame, readings: DataFrame) -> DataFrame:
    """Fit on ``training`` and add ``expected_kw`` to ``readings`` (0 without training data)."""
    group_stats = settle(
        _with_features(training)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(F.count("*").alias("count"), exact_sum("power_kw").alias("delivered"))
    )
    global_mean = (
        group_stats.agg(try_divide(exact_sum("delivered"), F.sum("count"))).first()[0]
        or 0.0
    )
    group_stats = group_stats.withColumn("expected_kw", lit(global_mean))
    scored = _with_features(readings).withColumn("expected_kw", lit(global_mean))

    count = F.sum("count")
    ratio = try_divide(
        exact_sum("delivered"), exact_sum(col("expected_kw") * col("count"))
    )
    factor = (ratio * count + PRIOR_READINGS) / (count + PRIOR_READINGS)
    for feature in _FEATURE_COLUMNS:
        factors = broadcast_if_small(
            settle(group_stats.groupBy(feature).agg(factor.alias("factor")))
        )
        group_stats = _apply(group_stats, factors, feature)
        scored = _apply(scored, factors, feature)
    return scored.select(*readings.columns, "expected_kw")


def _apply(df: DataFrame, factors: DataFrame, join_key: str) -> DataFrame:
    adjusted_kw = col("expected_kw") * coalesce("factor", lit(1.0))
    return (
        df.join(factors, join_key, "left")
        .withColumn("expected_kw", adjusted_kw)
        .drop("factor")
    )


def score_recent_readings(
    readings: DataFrame, today: Column, held_out_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Train on sessions started at least ``held_out_days`` before ``today``, and score the rest."""
    valid_readings = settle(readings.dropna(subset=["power_kw", "soc_pct"]))
    is_training = col("day") <= date_sub(today, held_out_days)
    scored = predict_power(
        valid_readings.filter(is_training), valid_readings.filter(~is_training)
    )
    return scored.select("event_id", "charger_id", "soc_pct", "power_kw", "expected_kw")
