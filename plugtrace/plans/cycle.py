"""The scheduled pipeline as a single job: land, archive, refresh the derived tables, and prune."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from plugtrace.functions.numbers import exact_sum
from plugtrace.plans.archive import RETENTION_HOURS, prune_landing
from plugtrace.plans.landing import land_new_events
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming.ingest import archive_landed
from plugtrace.streaming.sessions import refresh_gold


def run_cycle(
    warehouse: Warehouse,
    events: DataFrame | None = None,
    sites: DataFrame | None = None,
    now: datetime | Column | None = None,
    retention_hours: float = RETENTION_HOURS,
) -> int:
    """Update all warehouse tables and return the number of landing rows pruned.

    Rows in ``events`` ingested by ``now`` and not previously landed are processed along with rows
    landed by other writers. If ``now`` is omitted, all events are eligible and retention is
    measured from the latest landed row.

    Each step reads the previous step's stored output and touches only the days affected by new
    rows, so both interrupted and completed cycles are safe to rerun.
    """
    now = None if now is None else lit(now)
    if events is not None:
        eligible_events = (
            events if now is None else events.filter(col("ingest_ts") <= now)
        )
        land_new_events(warehouse, eligible_events)
    archive_landed(warehouse).awaitTermination()
    refresh_gold(warehouse.archive.stream(), warehouse, sites).awaitTermination()
    return prune_landing(warehouse.landing, warehouse.archive, retention_hours, now)


def summarize_stored_data(warehouse: Warehouse) -> DataFrame:
    """Return each charger's row count per table, total energy and fault count."""
    tables = {
        "landing_rows": warehouse.landing,
        "archive_rows": warehouse.archive,
        "sessions": warehouse.sessions,
        "readings": warehouse.readings,
    }
    dfs = [
        t.read().select("charger_id", lit(1).alias(name)) for name, t in tables.items()
    ]
    dfs.append(
        warehouse.daily.read().select("charger_id", "total_energy_kwh", "fault_count")
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return combined.groupBy("charger_id").agg(
        *[count(name).alias(name) for name in tables],
        exact_sum("total_energy_kwh").alias("energy_kwh"),
        coalesce(F.sum("fault_count"), lit(0)).alias("faults"),
    )
