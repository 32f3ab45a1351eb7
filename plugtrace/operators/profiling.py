"""Data profiling of raw ingested traffic, including replays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from plugtrace.functions.numbers import exact_weighted_sum, round_half_even
from plugtrace.functions.times import SECONDS_PER_DAY, seconds_between, utc_day
from plugtrace.operators.lines import classify_lines
from plugtrace.operators.ordered import (
    exact_percentile,
    rank_descending,
    build_value_distribution,
)
from plugtrace.operators.payloads import (
    call_time,
    filter_by_action,
    with_payload_fields,
)
from plugtrace.protocol import (
    FAULTED,
    MEASURANDS,
    METER_VALUES,
    START,
    STATUS_NOTIFICATION,
    STOP,
)
from plugtrace.runtime import settle

SUMMARIZED_MEASURES = ("power_kw", "energy_register_kwh", "soc_pct")
APPROX_PERCENTILES = (1, 25, 50, 75, 95, 99)


def _count_by(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(count("*").alias(output_col))


def count_by_action(events: DataFrame) -> DataFrame:
    """Count Calls per action and rank the actions by frequency."""
    counts = _count_by(events.filter(col("action").isNotNull()), "action", "calls")
    return rank_descending(counts, [], "calls", ["action"], "frequency_rank")


def count_by_status(events: DataFrame) -> DataFrame:
    """Count status notifications per reported status."""
    notifications = with_payload_fields(
        filter_by_action(events, STATUS_NOTIFICATION), "status"
    )
    return _count_by(notifications, "status", "notifications")


def count_by_fault_code(events: DataFrame) -> DataFrame:
    """Count Faulted notifications per error code, including null and ``NoError``."""
    notifications = with_payload_fields(
        filter_by_action(events, STATUS_NOTIFICATION), "status", "error_code"
    )
    return _count_by(
        notifications.filter(col("status") == FAULTED), "error_code", "notifications"
    )


def stop_reasons(events: DataFrame) -> DataFrame:
    """Count Stops per reported reason."""
    return _count_by(
        with_payload_fields(filter_by_action(events, STOP), "reason"), "reason", "stops"
    )


def count_by_context(events: DataFrame) -> DataFrame:
    """Count meter frames by the context of their first sample."""
    frames = with_payload_fields(
        filter_by_action(events, METER_VALUES), "meter_context"
    )
    return _count_by(frames, "meter_context", "frames")


def _unpivot_measures(events: DataFrame, measures: Sequence[str]) -> DataFrame:
    frames = with_payload_fields(filter_by_action(events, METER_VALUES), *measures)
    return frames.unpivot([], list(measures), "measure", "value")


def measurand_summary(
    events: DataFrame, measures: Sequence[str] = SUMMARIZED_MEASURES
) -> DataFrame:
    """Compute exact counts, mean, standard deviation, min, max and quartiles for each measure."""
    # A zero-weight null row keeps each measure in the summary even if there are no meter frames.
    placeholders = events.sparkSession.range(1).select(
        explode(lit(list(measures))).alias("measure"), lit(0).alias("weight")
    )
    observed_counts = (
        _unpivot_measures(events, measures).groupBy("measure", "value").count()
    )
    counts = settle(
        observed_counts.withColumnRenamed("count", "weight").unionByName(
            placeholders, allowMissingColumns=True
        )
    )

    value, weight = col("value"), col("weight")
    value_count = F.sum(when(value.isNotNull(), weight).otherwise(0))
    means = counts.groupBy("measure").agg(
        try_divide(exact_weighted_sum(value, weight), value_count).alias("mean")
    )
    sum_of_squares = exact_weighted_sum((value - col("mean")) ** 2, weight)
    return (
        build_value_distribution(counts, ["measure"])
        .join(broadcast(means), "measure")  # One row per requested measure.
        .groupBy("measure")
        .agg(
            value_count.alias("value_count"),
            (F.sum(weight) - value_count).alias("null_count"),
            F.max("mean").alias("mean_value"),
            when(value_count > 1, sqrt(sum_of_squares / (value_count - 1))).alias(
                "stddev_value"
            ),
            F.min(value).alias("min_value"),
            *[
                exact_percentile(percent).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ],
            F.max(value).alias("max_value"),
        )
    )


def estimate_measurand_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = APPROX_PERCENTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate all measurands' quantiles in one pass, within ``1 / accuracy`` relative rank error."""
    probabilities = [percent / 100 for percent in percentiles]
    return (
        _unpivot_measures(events, list(MEASURANDS))
        .groupBy("measure")
        .agg(
            lit(list(percentiles)).alias("percent"),
            count("value").alias("value_count"),
            percentile_approx("value", probabilities, accuracy).alias("estimate"),
        )
        .select("measure", "value_count", inline(arrays_zip("percent", "estimate")))
        .select("measure", "percent", "value_count", "estimate")
    )


def ingest_lag(events: DataFrame) -> DataFrame:
    """Summarize the lag from Call timestamp to ingestion by ingestion day, with exact percentiles."""
    lag_counts = settle(
        with_payload_fields(
            events.filter(col("action").isNotNull()), "payload_time", "meter_time"
        )
        .select("ingest_ts", call_time().alias("time"))
        .groupBy(
            utc_day("ingest_ts").alias("ingest_day"),
            utc_day("time").alias("content_day"),
            seconds_between("time", "ingest_ts").alias("value"),
        )
        .agg(count("time").alias("weight"))
        .filter(col("weight") > 0)
    )
    is_late = col("content_day") < col("ingest_day")
    return (
        build_value_distribution(lag_counts, ["ingest_day"], identity=["content_day"])
        .groupBy("ingest_day")
        .agg(
            F.sum("weight").alias("calls"),
            F.sum(when(is_late, col("weight")).otherwise(0)).alias("late_calls"),
            count_distinct("content_day").alias("content_days"),
            exact_percentile(50).alias("p50_lag"),
            exact_percentile(95).alias("p95_lag"),
            F.max("value").alias("max_lag"),
        )
    )


def _profile_calls(
    frames: DataFrame, connector_agg: Column, *keys: str, **extra_conditions: Column
) -> DataFrame:
    """Summarize the senders, time range and Start/Stop counts of Calls, overall or by ``keys``.

    ``connector_agg`` aggregates over one row per charger and connector. Each entry in
    ``extra_conditions`` adds a column counting the rows that satisfy it.
    """
    action = col("action")
    is_call = action.isNotNull()
    conditions = {
        **extra_conditions,
        "calls": is_call,
        "starts": action == START,
        "stops": action == STOP,
    }
    calls = frames.withColumns(
        {c: when(is_call, col(c)) for c in ("charger_id", "payload")}
    )
    connectors = (
        with_payload_fields(calls, "connector_id", "payload_time", "meter_time")
        .groupBy(*keys, "charger_id", "connector_id")
        .agg(
            F.min(call_time()).alias("first_time"),
            F.max(call_time()).alias("last_time"),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    totals = {name: coalesce(F.sum(name), lit(0)) for name in conditions}
    first_time = F.min("first_time")
    last_time = F.max("last_time")
    return connectors.groupBy(*keys).agg(
        *[totals[name].alias(name) for name in (*extra_conditions, "calls")],
        count_distinct("charger_id").alias("chargers"),
        connector_agg.alias("connectors"),
        first_time.alias("first_time"),
        last_time.alias("last_time"),
        round_half_even(
            seconds_between(first_time, last_time) / SECONDS_PER_DAY, 2
        ).alias("span_days"),
        totals["starts"].alias("starts"),
        totals["stops"].alias("stops"),
        (totals["starts"] - totals["stops"]).alias("delta"),
    )


def fleet_shape(frames: DataFrame) -> DataFrame:
    """Summarize all Calls in one row, including charger count, connector count and time range."""
    return _profile_calls(frames, count("connector_id"))


def log_profile(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compute parse counts and a fleet summary for each log in ``files``, including empty ones."""
    classified = classify_lines(lines.select("file_name", "line_text"))
    combined = classified.unionByName(
        files.select("file_name"), allowMissingColumns=True
    )
    connector_ids = sort_array(collect_set("connector_id")).cast("array<string>")
    return _profile_calls(
        combined,
        array_join(connector_ids, ","),
        "file_name",
        parsed=col("msg_type").isNotNull(),
        skipped=col("rejection").isNotNull(),
    )
