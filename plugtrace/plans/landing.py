"""Assign event ids to decoded lines, append them to the landing table, and write load receipts."""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
)

from plugtrace.functions.times import utc_day
from plugtrace.operators.drift import compute_daily_checksums
from plugtrace.operators.lines import (
    filter_accepted_frames,
    classify_lines,
    decode_frames,
    is_blank,
    line_count_aggregates,
)
from plugtrace.operators.ordered import (
    BLOCK_COLUMN,
    scan_preceding,
    split_skewed_groups,
    total,
)
from plugtrace.plans.loads import (
    FEED,
    FILES,
    Load,
    publish_events,
    read_distinct_receipts,
)
from plugtrace.runtime import broadcast_if_small, settle
from plugtrace.sources.logs import file_names, read_logs
from plugtrace.sources.tables import Table
from plugtrace.sources.warehouse import Warehouse

_SPLIT_KEYS = ["file_name", "split_start"]


def land_events(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Land events that already have ids, with ``source`` and ``source_seq`` if known.

    The ids are reserved first, so later loads never reuse them, even if these rows are pruned.
    """
    max_event_id = events.agg(F.max("event_id")).first()[0]
    if max_event_id is not None:
        warehouse.event_ids.cover(max_event_id)
        publish_events(warehouse, events, load_id)


def land_new_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Land the events whose ids are in neither the landing table nor the archive.

    Days whose id count and checksum match the archive are skipped. Individual ids are compared
    only for the remaining days.
    """
    ids = events.select("event_id", utc_day("ingest_ts").alias("ingest_day"))
    incoming_checksums = _id_checksums(ids)
    days = {day for day, *_ in incoming_checksums}
    landed, archived = (
        table.read(days) for table in (warehouse.landing, warehouse.archive)
    )
    mismatched_days = {day for day, *_ in incoming_checksums - _id_checksums(archived)}
    ids = warehouse.landing.within(ids, mismatched_days).select("event_id")
    known_ids = (
        landed.select("event_id")
        .union(archived.select("event_id"))
        .filter(_in_id_range(ids))
    )

    rows = events.withColumn("ingest_day", utc_day("ingest_ts"))
    rows = warehouse.landing.within(rows, mismatched_days)
    if not known_ids.isEmpty():
        new_ids = settle(ids.join(known_ids, "event_id", "left_anti"))
        rows = rows.filter(_in_id_range(new_ids)).join(
            broadcast_if_small(new_ids), "event_id", "left_semi"
        )
    land_events(warehouse, rows, f"events-{uuid.uuid4().hex}")


def _id_checksums(df: DataFrame) -> set[tuple]:
    return set(
        compute_daily_checksums(
            df.select("event_id", "ingest_day"), "ingest_day"
        ).collect()
    )


def _in_id_range(ids: DataFrame) -> Column:
    """Build a min/max predicate for these ids. Ids tend to increase, so it allows data skipping."""
    return col("event_id").between(
        *ids.agg(F.min("event_id"), F.max("event_id")).first()
    )


def land_lines(
    load: Load,
    lines: DataFrame,
    landed_at: Column,
    arrivals: DataFrame | None = None,
    paths: Sequence[str] = (),
    frames_before: int = 0,
) -> int:
    """Land the frames in log lines, with ids ordered by file name and line, and return the count.

    A file's frames share one ``ingest_ts``: its ``dropped_ts`` in ``arrivals``, or ``landed_at``.
    Their ``source_seq`` is offset by ``frames_before``. Each file gets a receipt, including empty
    files listed in ``paths``.

    The frames are never shuffled. Each task numbers the rows of its own file splits, and only
    one row per split is needed to compute that split's offset in the file and in the table.
    """
    frames = settle(
        decode_frames(lines).withColumn("counter", monotonically_increasing_id())
    )
    splits = _compute_split_offsets(frames)
    if arrivals is not None:
        splits = splits.join(
            arrivals.select("file_name", "dropped_ts"), "file_name", "left"
        )
        landed_at = coalesce("dropped_ts", landed_at)
    splits = settle(splits.withColumn("ingest_ts", landed_at))
    frame_count = splits.agg(F.sum("frames")).first()[0] or 0

    def assign_ids(last_id: int) -> tuple[DataFrame, DataFrame]:
        split_offsets = splits.withColumn("id_before", col("id_before") + last_id)
        position_in_split = col("counter") - col("first_counter") + 1
        events = frames.join(
            broadcast_if_small(split_offsets), _SPLIT_KEYS
        ).withColumns(
            {
                "event_id": col("id_before") + position_in_split,
                "source": col("file_name"),
                "source_seq": col("frames_before") + frames_before + position_in_split,
            }
        )
        return events, _build_file_receipts(
            file_names(load.warehouse.spark, paths), lines, split_offsets
        )

    load.run(frame_count, assign_ids)
    return frame_count


def land_files(
    load: Load,
    paths: Sequence[str],
    landed_at: Column,
    arrivals: DataFrame | None = None,
) -> None:
    """Read log files and pass them to ``land_lines``."""
    land_lines(load, read_logs(load.warehouse.spark, paths), landed_at, arrivals, paths)


def _compute_split_offsets(frames: DataFrame) -> DataFrame:
    """Compute each file split's frame count and its offsets within the file and the load."""
    splits = frames.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("frames"), F.min("counter").alias("first_counter")
    )
    frame_sum = total(col("frames"))
    load_offsets = scan_preceding(
        split_skewed_groups(settle(splits), [], _SPLIT_KEYS),
        [],
        _SPLIT_KEYS,
        id_before=frame_sum,
    )
    file_offsets = scan_preceding(
        load_offsets, ["file_name"], _SPLIT_KEYS, frames_before=frame_sum
    ).drop(BLOCK_COLUMN)
    return file_offsets.fillna(0, ["id_before", "frames_before"])


def _build_file_receipts(
    files: DataFrame, lines: DataFrame, splits: DataFrame
) -> DataFrame:
    """Build one receipt per file from its line and frame counts, without reparsing the lines."""
    line_counts = lines.groupBy("file_name").agg(count_if(~is_blank()).alias("lines"))
    counts = splits.unionByName(line_counts, allowMissingColumns=True)
    ingested, non_blank = (
        coalesce(F.sum(name), lit(0)) for name in ("frames", "lines")
    )
    return (
        counts.unionByName(files, allowMissingColumns=True)
        .groupBy(col("file_name").alias("source"))
        .agg(
            ingested.alias("ingested"),
            (non_blank - ingested).alias("skipped"),
            non_blank.alias("total"),
            F.max(col("id_before") + col("frames")).alias("last_event_id"),
        )
    )


def load_log_files(
    warehouse: Warehouse,
    paths: Sequence[str],
    arrivals: DataFrame | None = None,
    writer: str = "loader",
) -> DataFrame:
    """Land log files now, even if they were loaded before, and return their receipts.

    If the writer was interrupted while loading the same files, that load is resumed instead.
    """
    paths_hash = hashlib.sha256("\0".join(sorted(paths)).encode()).hexdigest()[:16]
    load = Load(warehouse, FILES, writer, f"{paths_hash}-{uuid.uuid4().hex}")
    if (unfinished_load_id := load.unfinished_before()).startswith(paths_hash):
        load = replace(load, load_id=unfinished_load_id)
    land_files(load, paths, timestamp_micros(lit(load.began_micros)), arrivals)
    receipts = read_distinct_receipts(warehouse.receipts.below(FILES, writer))
    return receipts.filter(col("load_id") == load.load_id)


def land_feed_lines(
    warehouse: Warehouse, lines: DataFrame, source: str, load_id: str
) -> None:
    """Land a batch of feed lines. Ids follow ``feed_seq``, including gaps, to avoid a sort."""
    classified = settle(classify_lines(lines).drop("line_text"))
    seq_bounds = F.min("feed_seq").alias("first"), F.max("feed_seq").alias("last")
    counts = classified.agg(*seq_bounds, *line_count_aggregates()).first().asDict()
    first_seq = counts.pop("first")
    last_seq = counts.pop("last")
    if first_seq is None:
        return

    def assign_ids(last_id: int) -> tuple[DataFrame, DataFrame]:
        events = filter_accepted_frames(classified).withColumns(
            {
                "event_id": col("feed_seq") - first_seq + (last_id + 1),
                "ingest_ts": col("received_ts"),
                "source": lit(source),
                "source_seq": col("feed_seq"),
            }
        )
        receipt = counts | {
            "source": source,
            "last_event_id": last_seq - first_seq + last_id + 1,
        }
        return events, warehouse.spark.createDataFrame(pa.Table.from_pylist([receipt]))

    Load(warehouse, FEED, source, load_id).run(last_seq - first_seq + 1, assign_ids)


def sum_line_counts(receipts: Table, by: Column | str) -> DataFrame:
    """Sum the receipts' ingested, skipped and total line counts per group."""
    counts = [F.sum(name).alias(name) for name in ("ingested", "skipped", "total")]
    return read_distinct_receipts(receipts).groupBy(by).agg(*counts)


def ingest_report(warehouse: Warehouse, by: str = "source") -> DataFrame:
    """Report ingested, skipped and total lines over all loads, per ``source`` or ``writer``."""
    return sum_line_counts(warehouse.receipts, by)
