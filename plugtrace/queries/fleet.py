"""Reports on the fleet's daily statistics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from plugtrace.operators import fleet
from plugtrace.operators.faults import distinct_faults
from plugtrace.operators.sessions import reconstruct_sessions
from plugtrace.plans import gold
from plugtrace.plans.archive import archive_days
from plugtrace.plans.publishing import publish_daily_stats
from plugtrace.sources.snapshot import charger_sites, raw_events
from plugtrace.sources.warehouse import Warehouse


def _compute_daily_stats(
    spark: SparkSession, folder: str, sites: DataFrame | None = None
) -> DataFrame:
    events = raw_events(spark, folder)
    # No statistic depends on session status, so ``now`` need not be derived from the events.
    sessions = reconstruct_sessions(events, now=datetime.now(UTC))
    return fleet.compute_daily_stats(sessions, distinct_faults(events), sites)


def build_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute energy, power, utilization and faults per connector and day from stored sessions."""
    warehouse = Warehouse.temporary(spark)
    events = raw_events(spark, folder)
    sites = charger_sites(spark, folder)
    gold.build_sessions(warehouse, events, sites)
    gold.build_daily_stats(warehouse, events, sites)
    return warehouse.daily.read()


def charger_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the daily statistics to charger level."""
    return fleet.charger_daily(
        _compute_daily_stats(spark, folder, charger_sites(spark, folder))
    )


def charger_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank chargers by energy sold per day and month, using the stored daily table."""
    daily = Warehouse.temporary(spark).daily
    daily.replace_all(_compute_daily_stats(spark, folder))
    return fleet.charger_ranking(daily.read())


def monthly_charger_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank chargers by energy sold per month, with their fault counts."""
    return fleet.monthly_charger_ranking(_compute_daily_stats(spark, folder))


def connector_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank connectors by energy sold per day and month."""
    return fleet.connector_ranking(_compute_daily_stats(spark, folder))


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return fleet-wide energy, session and fault totals per day and month."""
    return fleet.period_totals(_compute_daily_stats(spark, folder))


def unit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily energy, utilization and faults for each charger and connector."""
    return fleet.unit_history(_compute_daily_stats(spark, folder))


def fleet_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up totals at fleet, site and charger level, by day, by month and overall."""
    return fleet.fleet_rollup(
        _compute_daily_stats(spark, folder, charger_sites(spark, folder))
    )


def data_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates and number of chargers covered by the daily statistics."""
    return fleet.data_coverage(_compute_daily_stats(spark, folder))


def dimension_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the selectable days, months, chargers and connectors in display order."""
    return fleet.dimension_values(_compute_daily_stats(spark, folder))


def daily_stats_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of the daily charger statistics, published once per ingestion day."""
    warehouse = Warehouse.temporary(spark)
    archive_days(raw_events(spark, folder), warehouse.archive)
    publish_daily_stats(warehouse.archive, warehouse.daily_history)
    return warehouse.daily_history.read()
