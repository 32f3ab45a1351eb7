"""Archive landed frames, verify that the archive is complete, and prune the landing table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when

from plugtrace.functions.times import SECONDS_PER_HOUR, add_seconds, utc_day
from plugtrace.operators.live import get_lookback_cutoff
from plugtrace.operators.payloads import filter_by_action, with_payload_fields
from plugtrace.plans.compaction import resume_compaction
from plugtrace.protocol import START
from plugtrace.runtime import broadcast_if_small, settle
from plugtrace.sources import files
from plugtrace.sources.tables import Table

RETENTION_HOURS = 24


def with_ingest_day(events: DataFrame) -> DataFrame:
    """Add ``ingest_day`` if missing. An existing column is kept to preserve partition pruning."""
    if "ingest_day" in events.columns:
        return events
    return events.withColumn("ingest_day", utc_day("ingest_ts"))


def archive_new(landed: DataFrame, archive: Table) -> None:
    """Append landed rows missing from the archive, so streaming readers receive only new rows."""
    rows = with_ingest_day(landed)
    resume_compaction(archive, before_adding=rows)
    archive.add_missing(rows, "event_id")


def archive_days(
    landed: DataFrame, archive: Table, days: Collection[date] | None = None
) -> None:
    """Upsert landed rows into the archive for the given ingestion days (default: all).

    Archived rows already pruned from the landing table are preserved, and days with no landed rows
    are untouched. Streaming readers of the archive reprocess each rewritten partition in full.
    """
    rows = archive.within(with_ingest_day(landed), days).select(*archive.columns)
    if files.exists(archive.spark, archive.path):
        resume_compaction(archive, before_adding=rows)
        existing = archive.read(archive.partitions_of(rows))
        rows = rows.unionByName(existing.join(rows, "event_id", "left_anti"))
    archive.write(rows, regroup=False)


def _with_archived_flag(landed: DataFrame, archive: Table) -> DataFrame:
    """Add ``is_archived``, reading only event ids from the matching archive partitions."""
    archived = archive.read(archive.partitions_of(landed))
    archived_ids = archived.select("event_id", lit(True).alias("is_archived"))
    return landed.join(archived_ids, "event_id", "left").fillna(False, ["is_archived"])


def find_archive_gaps(landed: DataFrame, archive: Table) -> DataFrame:
    """Return the row count, unarchived row count and first missing event id per landed day."""
    landed_ids = with_ingest_day(landed).select("event_id", "ingest_day")
    is_missing = ~col("is_archived")
    return (
        _with_archived_flag(landed_ids, archive)
        .groupBy("ingest_day")
        .agg(
            count("*").alias("landing_rows"),
            count_if(is_missing).alias("missing"),
            F.min(when(is_missing, col("event_id"))).alias("first_missing_id"),
        )
    )


def backfill_archive(landed: DataFrame, archive: Table) -> DataFrame:
    """Backfill days with missing rows, verify the result, and return a report per landed day.

    Archived rows that are no longer in the landing table are preserved.
    """
    landed = with_ingest_day(landed).select(*archive.columns)
    gaps = settle(find_archive_gaps(landed, archive))
    days = archive.partitions_of(gaps.filter(col("missing") > 0))
    if days:
        backfill_rows = archive.within(landed, days)
        archive_days(backfill_rows, archive)
        if (
            not find_archive_gaps(backfill_rows, archive)
            .filter(col("missing") > 0)
            .isEmpty()
        ):
            raise RuntimeError(
                f"{archive.path} still lacks landed rows after catching up"
            )
    archived_counts = (
        archive.read(archive.partitions_of(gaps)).groupBy("ingest_day").count()
    )
    return gaps.join(archived_counts, "ingest_day").select(
        "ingest_day",
        "landing_rows",
        col("missing").alias("missing_before"),
        "first_missing_id",
        (col("missing") > 0).alias("repaired"),
        col("count").alias("archived_after"),
    )


def prune_landing(
    landing: Table,
    archive: Table,
    retention_hours: float = RETENTION_HOURS,
    now: Column | None = None,
) -> int:
    """Delete already archived landing rows older than ``retention_hours`` and return the count.

    Age is measured from ``now``, which defaults to the latest arrival time. Only partitions up to
    the cutoff are read, and only partially expired loads are rewritten.
    """
    if now is None:
        now = get_lookback_cutoff(landing.read(landing.stored_partitions()[-1:]))
    cutoff = add_seconds(now, -retention_hours * SECONDS_PER_HOUR)
    candidates = landing.read().filter(col("ingest_day") <= utc_day(cutoff))
    is_expired = col("is_archived") & (col("ingest_ts") < cutoff)
    flagged = _with_archived_flag(candidates, archive).withColumn(
        "is_expired", is_expired
    )
    load_stats = settle(
        flagged.groupBy(*landing.partition_by).agg(
            count_if("is_expired").alias("expired"),
            bool_and("is_expired").alias("emptied"),
        )
    )
    day_stats = (
        load_stats.groupBy("ingest_day")
        .agg(F.sum("expired"), bool_and("emptied"))
        .collect()
    )
    expired_days = [day for day, _, all_expired in day_stats if all_expired]
    retained_day_loads = landing.within(
        load_stats, [day for day, _, all_expired in day_stats if not all_expired]
    )

    loads_to_rewrite = retained_day_loads.filter("expired > 0 AND NOT emptied").select(
        *landing.partition_by
    )
    if days_to_rewrite := landing.partitions_of(loads_to_rewrite):
        remaining = landing.within(flagged, days_to_rewrite).filter(~col("is_expired"))
        landing.write(
            remaining.join(
                broadcast_if_small(loads_to_rewrite),
                loads_to_rewrite.columns,
                "left_semi",
            )
        )
    landing.clear_all(retained_day_loads.filter("emptied"))
    for day in expired_days:
        landing.clear(day)
    return sum(expired_count for _, expired_count, _ in day_stats)


def find_affected_days(
    events: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Return the distinct (ingestion day, start day) pairs of Start frames.

    ``first_day`` and ``last_day`` are optional inclusive bounds on the start day.
    """
    day_pairs = (
        with_payload_fields(
            filter_by_action(with_ingest_day(events), START), "stated_time"
        )
        .select("ingest_day", utc_day("stated_time").alias("content_day"))
        .filter(col("content_day").isNotNull())
    )
    if first_day is not None:
        day_pairs = day_pairs.filter(col("content_day") >= first_day)
    if last_day is not None:
        day_pairs = day_pairs.filter(col("content_day") <= last_day)
    return day_pairs.distinct()
