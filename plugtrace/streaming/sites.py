"""Running totals per site: faults by day, and charging power by 15-minute window.

Neither uses a watermark, since offline chargers report days late. Each batch appends its partial
aggregates to a ledger partitioned by day, and recomputes only the affected groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from plugtrace.functions.numbers import exact_sum
from plugtrace.functions.times import period_number, utc_day
from plugtrace.operators.faults import get_faults_with_digest
from plugtrace.operators.live import LIVE_WINDOW_MINUTES
from plugtrace.operators.payloads import filter_by_action, sample_time
from plugtrace.operators.replays import with_frame_digest
from plugtrace.operators.sites import with_sites
from plugtrace.protocol import METER_VALUES
from plugtrace.schemas import ARRIVAL, CONNECTOR
from plugtrace.sources.tables import Table
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming.batches import Job
from plugtrace.streaming.dedup import dedup_batch_within_window, dedup_by_precedence

LOAD_WINDOW_SECONDS = 900

_FAULTS_SCHEMA = "site_id string, day date, error_code string, faults bigint, last_fault_time timestamp"
_CONNECTOR_LOAD_SCHEMA = (
    "site_id string, window_start timestamp, charger_id string, connector_id bigint, "
    "samples bigint, power_sum double, day date"
)


def daily_faults_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``count_daily_faults``."""
    return warehouse.table("site_daily_faults", _FAULTS_SCHEMA, "day")


def site_load_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``track_site_load``."""
    schema = (
        "site_id string, window_start timestamp, samples bigint, connectors bigint, "
        "load_kw double, day date"
    )
    return warehouse.table("site_load", schema, "day")


def count_daily_faults(
    events: DataFrame,
    warehouse: Warehouse,
    sites: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert distinct fault counts per site, day and error code. Events may arrive in any order."""
    job = Job(warehouse, "count_daily_faults")
    group_keys = ["site_id", "day", "error_code"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_faults = (
            job.received(batch).filter(~col("displaces")).withColumn("faults", lit(1))
        )
        charger_totals = aggregate_faults(
            new_faults, ["charger_id", "day", "error_code"]
        )
        new_partials = aggregate_faults(with_sites(charger_totals, sites), group_keys)
        all_partials = job.ledger(batch_id, _FAULTS_SCHEMA, "day").extend_groups(
            new_partials, group_keys
        )
        daily_faults_table(warehouse).upsert(
            aggregate_faults(all_partials, group_keys), group_keys
        )

    def aggregate_faults(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("faults").alias("faults"),
            F.max("last_fault_time").alias("last_fault_time"),
        )

    faults = get_faults_with_digest(events).withColumnRenamed(
        "fault_time", "last_fault_time"
    )
    return job.start(
        dedup_by_precedence(faults, ["event_id"]),
        process_batch,
        every,
        output_mode="update",
    )


def track_site_load(
    events: DataFrame,
    warehouse: Warehouse,
    sites: DataFrame | None = None,
    window_seconds: int = LOAD_WINDOW_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each site's load (the sum of its connectors' mean power) per sample-time window.

    Events must be in arrival order. Duplicates within the live window are dropped.
    """
    job = Job(warehouse, "track_site_load")
    group_keys = ["site_id", "day", "window_start"]
    window_number = period_number(sample_time(), window_seconds)
    window_start = timestamp_seconds(window_number * window_seconds)
    fields = ("connector_id", "payload_time", "meter_time", "power_kw")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_partials = (
            dedup_batch_within_window(job, batch, batch_id, LIVE_WINDOW_MINUTES)
            .groupBy(*CONNECTOR, window_start.alias("window_start"))
            .agg(count("*").alias("samples"), exact_sum("power_kw").alias("power_sum"))
            .withColumn("day", utc_day("window_start"))
        )
        site_loads = (
            job.ledger(batch_id, _CONNECTOR_LOAD_SCHEMA, "day")
            .extend_groups(with_sites(new_partials, sites), group_keys)
            .groupBy(*group_keys, *CONNECTOR)
            .agg(
                F.sum("samples").alias("samples"),
                exact_sum("power_sum").alias("power_sum"),
            )
            .groupBy(*group_keys)
            .agg(
                F.sum("samples").alias("samples"),
                count("*").alias("connectors"),
                exact_sum(col("power_sum") / col("samples")).alias("load_kw"),
            )
        )
        site_load_table(warehouse).upsert(site_loads, group_keys)

    meter_frames = with_frame_digest(filter_by_action(events, METER_VALUES), *fields)
    samples = meter_frames.filter(col("power_kw").isNotNull())
    columns = ("digest", *ARRIVAL, "charger_id", *fields)
    return job.start_without_repeats(samples, columns, process_batch, every)
