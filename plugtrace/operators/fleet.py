"""Daily statistics, and the rollups and rankings over them.

Each level aggregates the rounded rows of the level below, so that displayed totals reconcile.
Idle days have no row and therefore do not lower averages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from plugtrace.functions.numbers import exact_mean, exact_sum, round_half_even
from plugtrace.functions.times import SECONDS_PER_DAY, format_day, format_month
from plugtrace.operators.faults import WHOLE_CHARGER_CONNECTOR_ID
from plugtrace.operators.ordered import with_row_number, rank_descending
from plugtrace.operators.sites import with_sites
from plugtrace.schemas import CONNECTOR, DAILY, column_names


def _round_columns(df: DataFrame, **scales: int) -> DataFrame:
    """Round columns after aggregation. Rounding inside ``agg`` would repeat each sum five times."""
    return df.withColumns(
        {name: round_half_even(name, scale) for name, scale in scales.items()}
    )


def compute_daily_stats(
    sessions: DataFrame, faults: DataFrame, sites: DataFrame | None = None
) -> DataFrame:
    """Aggregate sessions and faults to one row per connector and day that has either.

    A session is attributed entirely to its start day, so utilization can exceed 100%. Sessions and
    faults with a null connector may come from different connectors, so they get separate rows.
    """
    measures = ("total_energy_kwh", "avg_power", "peak_power", "duration")
    facts = sessions.select(*CONNECTOR, "day", *measures, lit(True).alias("is_session"))
    facts = facts.unionByName(
        faults.select(*CONNECTOR, "day", lit(False).alias("is_session")),
        allowMissingColumns=True,
    )
    is_null_connector_session = (
        col("connector_id").isNull() & col("is_session")
    ).alias("apart")
    session_count = count_if("is_session")
    total_seconds = exact_sum("duration")
    daily = facts.groupBy(*CONNECTOR, "day", is_null_connector_session).agg(
        session_count.alias("session_count"),
        exact_sum("total_energy_kwh").alias("total_energy_kwh"),
        exact_mean("avg_power").alias("avg_power"),
        F.max("peak_power").alias("peak_power"),
        when(session_count > 0, total_seconds).alias("seconds_in_session"),
        (total_seconds / SECONDS_PER_DAY * 100).alias("utilization_pct"),
        count_if(~col("is_session")).alias("fault_count"),
    )
    daily = _round_columns(daily, total_energy_kwh=3, avg_power=2, utilization_pct=2)
    return with_sites(daily, sites).select(*column_names(DAILY))


def charger_daily(daily: DataFrame) -> DataFrame:
    """Roll up daily connector rows to charger level, with ``connector_id`` set to 0."""
    chargers = daily.groupBy("charger_id", "day").agg(
        lit(WHOLE_CHARGER_CONNECTOR_ID).cast("bigint").alias("connector_id"),
        F.max("site_id").alias("site_id"),
        F.sum("session_count").alias("session_count"),
        exact_sum("total_energy_kwh").alias("total_energy_kwh"),
        exact_mean("avg_power").alias("avg_power"),
        F.max("peak_power").alias("peak_power"),
        exact_sum("seconds_in_session").alias("seconds_in_session"),
        exact_mean("utilization_pct").alias("utilization_pct"),
        F.sum("fault_count").alias("fault_count"),
    )
    return _round_columns(chargers, avg_power=2, utilization_pct=2).select(
        *column_names(DAILY)
    )


def _period_struct(grain: str, period: Column) -> Column:
    return struct(lit(grain).alias("grain"), period.alias("period"))


def explode_periods(
    df: DataFrame, day_column: str, overall: Column | None = None
) -> DataFrame:
    """Explode each row into its day and month periods, plus the ``overall`` period if given."""
    periods = [
        _period_struct("day", format_day(day_column)),
        _period_struct("month", format_month(day_column)),
    ]
    if overall is not None:
        periods.append(_period_struct("all", overall))
    return df.select("*", inline(array(*periods)))


def _aggregate_by_period(
    daily: DataFrame, keys: tuple[str, ...], period: str | None
) -> DataFrame:
    exploded = explode_periods(daily, "day")
    if period is not None:
        # The first predicate is implied by the second, but lets a table scan prune the other days.
        exploded = exploded.filter(
            format_day("day").startswith(period) & (col("period") == period)
        )
    period_stats = exploded.groupBy("grain", "period", *keys).agg(
        exact_sum("total_energy_kwh").alias("energy_kwh"),
        exact_mean("utilization_pct").alias("avg_utilization_pct"),
        F.sum("session_count").alias("sessions"),
        F.sum("fault_count").alias("faults"),
    )
    return _round_columns(period_stats, energy_kwh=2, avg_utilization_pct=2)


def _rank_by_energy(period_stats: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rank_descending(
        period_stats, ["grain", "period"], "energy_kwh", keys, "energy_rank"
    )


def charger_ranking(daily: DataFrame, period: str | None = None) -> DataFrame:
    """Rank chargers by energy sold in one ``yyyy-MM-dd`` or ``yyyy-MM`` period, or in every period."""
    keys = ("charger_id",)
    return _rank_by_energy(
        _aggregate_by_period(charger_daily(daily), keys, period), keys
    )


def monthly_charger_ranking(daily: DataFrame) -> DataFrame:
    """Rank chargers by energy sold in each month."""
    keys = ("charger_id",)
    monthly = _aggregate_by_period(charger_daily(daily), keys, None).filter(
        col("grain") == "month"
    )
    return (
        _rank_by_energy(monthly, keys)
        .drop("grain")
        .withColumnRenamed("period", "month")
    )


def connector_ranking(daily: DataFrame, period: str | None = None) -> DataFrame:
    """Rank connectors across the fleet by energy sold in one day or month, or in every period."""
    return _rank_by_energy(_aggregate_by_period(daily, CONNECTOR, period), CONNECTOR)


def period_totals(daily: DataFrame, period: str | None = None) -> DataFrame:
    """Sum fleet energy, sessions and faults per period. Totals reconcile with ``charger_ranking``."""
    return (
        _aggregate_by_period(charger_daily(daily), ("charger_id",), period)
        .groupBy("grain", "period")
        .agg(
            exact_sum("energy_kwh").alias("energy_kwh"),
            F.sum("sessions").alias("sessions"),
            F.sum("faults").alias("faults"),
        )
    )


def unit_history(daily: DataFrame) -> DataFrame:
    """Return daily metrics per connector and per charger. Charger rows have a null ``connector_id``."""
    chargers = charger_daily(daily).withColumn("connector_id", lit(None).cast("bigint"))
    units = chargers.unionByName(daily.filter(col("connector_id").isNotNull()))
    # Window partitions stay small: each connector or charger has at most one row per day.
    unit_window = Window.partitionBy(*CONNECTOR)
    return units.select(
        *CONNECTOR,
        "day",
        round_half_even(col("total_energy_kwh"), 2).alias("energy_kwh"),
        col("utilization_pct").alias("avg_utilization_pct"),
        col("fault_count").alias("faults"),
        F.sum("fault_count").over(unit_window).alias("total_faults"),
    )


def fleet_rollup(daily: DataFrame) -> DataFrame:
    """Compute fleet, site and charger totals by day, by month and overall."""
    # Pre-aggregate to one row per charger and period, so the row count is the distinct charger count.
    chargers = (
        explode_periods(charger_daily(daily), "day", overall=lit(None).cast("string"))
        .groupBy("grain", "period", "site_id", "charger_id")
        .agg(
            count("*").alias("days"),
            F.sum("session_count").alias("sessions"),
            exact_sum("total_energy_kwh").alias("energy_kwh"),
            exact_sum("utilization_pct").alias("utilization"),
            F.sum("fault_count").alias("faults"),
        )
    )
    keys = ["grain", "period", "site_id", "charger_id"]
    rollup_level = (
        when(grouping("site_id") == 1, "fleet")
        .when(grouping("charger_id") == 1, "site")
        .otherwise("charger")
    )
    measures = {
        "chargers": count("*"),
        "sessions": F.sum("sessions"),
        "energy_kwh": exact_sum("energy_kwh"),
        "avg_utilization_pct": exact_sum("utilization") / F.sum("days"),
        "faults": F.sum("faults"),
    }
    return (
        chargers.groupingSets([keys[:2], keys[:3], keys], *keys)
        .agg(
            rollup_level.alias("place_level"),
            *[expr.alias(name) for name, expr in measures.items()],
        )
        .select("place_level", "site_id", "charger_id", "grain", "period", *measures)
    )


def data_coverage(daily: DataFrame) -> DataFrame:
    """Return one row with the first day, the last day and the distinct charger count."""
    return daily.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count_distinct("charger_id").alias("chargers"),
    )


def dimension_values(daily: DataFrame) -> DataFrame:
    """List filter options: days and months newest first, chargers and connectors ascending."""

    def build_option(
        dimension: str, label: Column, sort_key: Column, charger_id: Column
    ) -> Column:
        return struct(
            lit(dimension).alias("dimension"),
            charger_id.alias("charger_id"),
            label.alias("label"),
            sort_key.cast("bigint").alias("sort_key"),
        )

    charger = col("charger_id")
    connector = col("connector_id")
    null_charger = lit(None).cast("string")
    options = array(
        build_option("day", format_day("day"), -unix_date("day"), null_charger),
        build_option(
            "month",
            format_month("day"),
            -unix_date(trunc("day", "month")),
            null_charger,
        ),
        build_option("charger", charger, lit(0), null_charger),
        build_option("connector", connector.cast("string"), connector, charger),
    )
    values = daily.select(inline(options)).filter(col("label").isNotNull()).distinct()
    keys = ["dimension", "charger_id"]
    order_by = ["sort_key", "label"]
    return with_row_number(values, keys, order_by, "list_position").drop("sort_key")
