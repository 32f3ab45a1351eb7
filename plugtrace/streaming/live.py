"""Streaming jobs that maintain the live views: latest readings per charger and the overview."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from plugtrace.operators.lines import (
    filter_accepted_frames,
    classify_lines,
    line_count_aggregates,
)
from plugtrace.operators.live import (
    LIVE_WINDOW_MINUTES,
    get_latest_readings,
    filter_live_window,
    build_live_overview,
)
from plugtrace.runtime import settle
from plugtrace.schemas import OVERVIEW, RAW_EVENTS
from plugtrace.sources.tables import Table
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming.batches import Job

# Number of slot partitions that batches write to round-robin. Cannot change once a job has started.
READING_SLOTS = 16
_CURRENT = "current"


def reading_versions_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``track_latest_readings``.

    A charger's current row is the one with the highest ``batch_id``.
    """
    readings_schema = (
        "charger_id string, power_kw double, soc_pct double, last_seen timestamp"
    )
    return warehouse.table(
        "reading_versions", f"{readings_schema}, batch_id bigint, slot int", "slot"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_row = max_by(struct("*"), "batch_id").alias("newest")
    return versions.groupBy("charger_id").agg(latest_row).select("newest.*")


def read_latest_readings(warehouse: Warehouse) -> DataFrame:
    """Return the latest row upserted by ``track_latest_readings`` for each charger."""
    return _get_latest_versions(reading_versions_table(warehouse).read()).drop(
        "batch_id", "slot"
    )


def overview_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``publish_overview``. Each batch overwrites its only partition."""
    return warehouse.table("charger_overview", f"{OVERVIEW}, edition string", "edition")


def overview_line_counts_table(warehouse: Warehouse) -> Table:
    """Return the table of ingested and skipped line counts per ``publish_overview`` batch."""
    schema = "ingested bigint, skipped bigint, total bigint, batch_id bigint"
    return warehouse.table("overview_line_counts", schema, "batch_id")


def track_latest_readings(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each charger's latest power, state of charge and last-seen time.

    Events may arrive in any order. Each batch writes only the chargers that changed. A batch that
    writes to slot 0 also compacts all other slots into it, so later batches can overwrite them.
    """
    table = reading_versions_table(warehouse)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        versions = updates.withColumn("batch_id", lit(batch_id).cast("bigint"))
        slot = batch_id % READING_SLOTS
        if slot == 0:
            versions = _get_latest_versions(
                versions.unionByName(table.read().drop("slot"))
            )
        table.write(versions.withColumn("slot", lit(slot)), regroup=False)

    job = Job(warehouse, "track_latest_readings")
    return job.start(
        get_latest_readings(events), process_batch, every, output_mode="update"
    )


def publish_overview(
    feed: DataFrame,
    warehouse: Warehouse,
    window_minutes: float = LIVE_WINDOW_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Decode a stream of feed lines, and publish the charger overview after each batch.

    The state holds every frame in the window, because an expiring frame can change any row.
    """
    job = Job(warehouse, "publish_overview")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        classified = settle(classify_lines(batch).drop("line_text"))
        counts = classified.agg(
            *line_count_aggregates(), lit(batch_id).alias("batch_id")
        )
        overview_line_counts_table(warehouse).write(counts, regroup=False)

        frames = filter_accepted_frames(classified).withColumnsRenamed(
            {"feed_seq": "event_id", "received_ts": "ingest_ts"}
        )
        combined_frames = job.carried_into(batch_id, RAW_EVENTS).unionByName(frames)
        job.carry_over(filter_live_window(combined_frames, window_minutes), batch_id)
        overview = build_live_overview(job.carried_into(batch_id + 1, RAW_EVENTS))
        overview_table(warehouse).write(
            overview.withColumn("edition", lit(_CURRENT)), False
        )

    return job.start(feed, process_batch, every)
