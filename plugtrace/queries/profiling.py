"""Data profiling reports on the landed traffic."""

from pyspark.sql import DataFrame, SparkSession

from plugtrace.operators import profiling
from plugtrace.plans import sketches
from plugtrace.sources.snapshot import raw_events
from plugtrace.sources.warehouse import Warehouse


def fleet_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize all landed Calls in one row: chargers, connectors, time span, Starts and Stops."""
    return profiling.fleet_shape(raw_events(spark, folder))


def action_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count Calls by protocol action."""
    return profiling.count_by_action(raw_events(spark, folder))


def status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count status notifications by connector state."""
    return profiling.count_by_status(raw_events(spark, folder))


def fault_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Count Faulted status notifications by error code."""
    return profiling.count_by_fault_code(raw_events(spark, folder))


def stop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stop reasons of charging transactions."""
    return profiling.stop_reasons(raw_events(spark, folder))


def context_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count meter frames by sampling context."""
    return profiling.count_by_context(raw_events(spark, folder))


def measurand_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact distributions of power, energy register and state of charge."""
    return profiling.measurand_summary(raw_events(spark, folder))


def measurand_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles for all eight measurands."""
    return profiling.estimate_measurand_quantiles(raw_events(spark, folder))


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lag between the payload and ingestion times of Calls, per ingestion day."""
    return profiling.ingest_lag(raw_events(spark, folder))


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct chargers and frames by day, by month and overall from stored sketches."""
    warehouse = Warehouse.temporary(spark)
    sketches.build_daily_sketches(warehouse, raw_events(spark, folder))
    return sketches.estimate_distinct_counts(warehouse)
