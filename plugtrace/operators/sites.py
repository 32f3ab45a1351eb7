"""Optional charger-to-site lookup and site-level load metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    lead,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    when,
)

from plugtrace.functions.numbers import (
    to_fixed_point_parts,
    exact_sum,
    from_fixed_point_parts,
)
from plugtrace.functions.times import (
    SECONDS_PER_HOUR,
    last_period_before,
    period_number,
    seconds_in_period,
)
from plugtrace.operators.ordered import scan_preceding, split_skewed_groups, total
from plugtrace.operators.ranges import explode_range
from plugtrace.runtime import settle


def with_sites(df: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Add each charger's ``site_id``, which is null if it is unmapped or ``sites`` is None.

    The lookup table grows with the fleet, so Spark decides whether to broadcast it based on size.
    """
    if sites is None:
        return df.withColumn("site_id", lit(None).cast("string"))
    return df.join(sites.select("charger_id", "site_id"), "charger_id", "left")


def site_hourly_energy(sessions: DataFrame) -> DataFrame:
    """Prorate each session's energy over its duration and sum it by site and clock hour.

    A session contributes directly to its first and last hour. The full hours in between are
    encoded as two deltas to the site's rate, so its processing cost is independent of duration.
    """
    deltas = _compute_hourly_deltas(sessions.filter(col("duration") > 0))
    # Each window partition has at most one row per hour, regardless of the site's session count.
    hour_window = Window.partitionBy("site_id").orderBy("hour")
    running_totals = deltas.withColumns(
        {
            "running": F.sum("step").over(hour_window),
            "rate": from_fixed_point_parts(
                F.sum("rate").over(hour_window), F.sum("huge_rate").over(hour_window)
            ),
            "next_hour": lead("hour").over(hour_window),
        }
    )
    end_hour = when(col("running") > 0, col("next_hour") - 1).otherwise(col("hour"))
    hours = explode_range(running_totals, col("hour"), end_hour, "covered_hour")
    boundary_totals = {
        name: when(col("covered_hour") == col("hour"), col(name)).otherwise(0)
        for name in ("sessions", "seconds", "energy")
    }
    return hours.select(
        "site_id",
        timestamp_seconds(col("covered_hour") * SECONDS_PER_HOUR).alias("hour_start"),
        (col("running") + boundary_totals["sessions"]).alias("sessions"),
        (col("running") * SECONDS_PER_HOUR + boundary_totals["seconds"]).alias(
            "session_seconds"
        ),
        (col("rate") + boundary_totals["energy"]).alias("energy_kwh"),
    )


def _compute_hourly_deltas(sessions: DataFrame) -> DataFrame:
    """Aggregate first- and last-hour contributions and full-hour rate deltas by site and hour."""
    first_hour = period_number("start_time", SECONDS_PER_HOUR)
    last_hour = last_period_before("end_time", SECONDS_PER_HOUR)
    has_full_hours = last_hour > first_hour + 1
    change_points = [
        when(condition, struct(hour.alias("hour"), lit(delta).alias("step")))
        for condition, hour, delta in (
            (lit(True), first_hour, 0),
            (last_hour > first_hour, last_hour, 0),
            (has_full_hours, first_hour + 1, 1),
            (has_full_hours, last_hour, -1),
        )
    ]
    kwh_per_second = col("total_energy_kwh") / col("duration")
    is_boundary_hour = col("step") == 0
    overlap_seconds = when(
        is_boundary_hour,
        seconds_in_period("start_time", "end_time", col("hour"), SECONDS_PER_HOUR),
    )
    rate, overflow_rate = to_fixed_point_parts(
        kwh_per_second * SECONDS_PER_HOUR * col("step")
    )
    return (
        sessions.select("*", inline(array_compact(array(*change_points))))
        .groupBy("site_id", "hour")
        .agg(
            count_if(is_boundary_hour).alias("sessions"),
            exact_sum(overlap_seconds).alias("seconds"),
            exact_sum(kwh_per_second * overlap_seconds).alias("energy"),
            F.sum("step").alias("step"),
            F.sum(rate).alias("rate"),
            F.sum(overflow_rate).alias("huge_rate"),
        )
    )


def site_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return each site's peak number of concurrent sessions and when it was first reached."""
    boundaries = array(
        struct(col("start_time").alias("time"), lit(1).alias("step")),
        struct(col("end_time").alias("time"), lit(-1).alias("step")),
    )
    deltas = (
        sessions.filter(col("duration") > 0)
        .select("site_id", inline(boundaries))
        .groupBy("site_id", "time")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("starts"))
    )
    blocks = split_skewed_groups(settle(deltas), ["site_id"], ["time"])
    running_totals = scan_preceding(
        blocks, ["site_id"], ["time"], before=total(col("change"))
    )
    concurrency = coalesce("before", lit(0)) + col("change")
    return running_totals.groupBy("site_id").agg(
        F.sum("starts").alias("sessions"),
        F.max(concurrency).alias("peak_sessions"),
        min_by("time", struct(-concurrency, "time")).alias("peak_time"),
    )
