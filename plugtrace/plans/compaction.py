"""Compact the small files that frequent runs leave in closed archive and readings partitions.

Archive rows are first staged and validated against the original files. Only then is the partition
overwritten from the staged copy, and a journal lets a later run retry that step, so an
interruption cannot lose rows.

File names sort in publication order. A compacted file merges consecutive files and takes the name
of the last, so a stream that has processed them all skips it, while any other stream reads it.
Each row records its original file, so a job that processed only some of them can drop those rows.

Rows take ten times their on-disk size in memory, so no task sorts a whole compacted file. The
staged copy is sorted in small non-overlapping runs, which are concatenated into compacted files.
"""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    create_map,
    floor,
    lit,
    pmod,
    xxhash64,
)

from plugtrace.operators.drift import compute_daily_checksums
from plugtrace.runtime import broadcast_if_small, settle, tuned
from plugtrace.sources import files
from plugtrace.sources.marks import DurableRecord
from plugtrace.sources.tables import ORIGIN_COLUMN, UNPUBLISHED_MARKER, Table

TARGET_BYTES = 128 << 20

# On-disk bytes sorted by each task.
RUN_BYTES = 4 << 20

# Rewrites each day into the given number of files. Returns each day's last file name if changed.
MergeFunction = Callable[[Table, dict[date, int], int], dict[date, str] | None]


def _journal(archive: Table) -> DurableRecord:
    return DurableRecord(archive.spark, f"{archive.path}/_compaction")


def _compaction_marker_path(table: Table, day: date) -> str:
    return f"{table.below(day).path}/_compacted"


def _get_file_stats(table: Table, days: Collection[date] | None) -> DataFrame:
    return (
        table.data_files(days)
        .groupBy(table.partition_by[0])
        .agg(
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.max("file_name").alias("last"),
        )
    )


def _collect_checksums(table: Table, rows: DataFrame) -> set[tuple]:
    return set(
        compute_daily_checksums(
            rows.select(*table.columns), table.partition_by[0]
        ).collect()
    )


def _lookup_by_day(table: Table, values_by_day: dict[date, int]) -> Column:
    """Look up the value for a row's day. Keys are strings because year-1 dates fail to convert."""
    entries = [
        lit(item) for day, value in values_by_day.items() for item in (str(day), value)
    ]
    return create_map(*entries)[col(table.partition_by[0]).cast("string")]


def _bin_offset(table: Table, bins: dict[date, int]) -> Column:
    return _lookup_by_day(table, dict(zip(bins, accumulate(bins.values(), initial=0))))


def _in_bins(archive: Table, bins: dict[date, int], target_bytes: int) -> DataFrame:
    """Read the given days and add a ``bin`` column that groups consecutive files for merging."""
    # This window runs over file metadata only: one row per file, partitioned by day.
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("ingest_day").orderBy("file_name")
    )
    bin_id = _bin_offset(archive, bins) + floor(
        (cumulative_bytes - col("size")) / target_bytes
    )
    file_bins = (
        archive.data_files(bins).withColumn("bin", bin_id.cast("int")).drop("size")
    )
    rows = archive.read_with_origins(bins)
    return rows.join(broadcast_if_small(settle(file_bins)), ["ingest_day", "file_name"])


def _replace_partitions(
    archive: Table, copy: DataFrame, bins: int, expected_checksums: set[tuple]
) -> None:
    """Overwrite the partitions in ``copy`` with one file per bin, verify and publish to streams."""
    days = [day for day, *_ in expected_checksums]
    merged = copy.repartitionById(bins, "bin").select(*archive.columns, ORIGIN_COLUMN)
    # Without a spare concurrent writer, Spark sorts by day even though each task has only one day.
    with tuned(archive.spark, "spark.sql.maxConcurrentOutputFileWriters", 2):
        replace(archive, sort_by=()).overwrite(merged, UNPUBLISHED_MARKER)
    written = archive.read_with_origins(days)
    if _collect_checksums(archive, written) != expected_checksums:
        raise RuntimeError(
            f"the merged files of {archive.path} differ from their checked copy"
        )
    last_origin = array_max(
        collect_set(ORIGIN_COLUMN)
    )  # F.max on strings would sort all rows.
    renames = written.groupBy("ingest_day", "file_name").agg(last_origin.alias("last"))
    for day, temp_name, final_name in renames.orderBy("ingest_day", "last").collect():
        partition_path = archive.below(day).path
        files.publish(
            archive.spark,
            f"{partition_path}/{temp_name}",
            f"{partition_path}/{final_name}",
        )
    _journal(archive).write({})


def resume_compaction(archive: Table, before_adding: DataFrame | None = None) -> None:
    """Resume an interrupted compaction.

    If ``before_adding`` is given, resume only if any of its rows fall in the affected partitions.
    """
    if pending := _journal(archive).read():
        if (
            before_adding is None
            or not archive.within(before_adding, pending["days"]).isEmpty()
        ):
            staged = archive.spark.read.parquet(pending["copy"])
            _replace_partitions(
                archive, staged, pending["bins"], _collect_checksums(archive, staged)
            )


def _merge_archive(archive: Table, bins: dict[date, int], target_bytes: int) -> None:
    staging_dir = files.StagingFolder(archive.spark, archive.path)
    total_bins = sum(bins.values())
    path = f"{staging_dir.path}/rows"
    total_bytes = _get_file_stats(archive, bins).agg(F.sum("bytes")).first()[0]
    rows = _in_bins(archive, bins, target_bytes).drop("file_name")
    sort_cols = ("bin", *archive.sort_by)
    sorted_runs = rows.repartitionByRange(
        -(-total_bytes // RUN_BYTES), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    # Clean up this shuffle's files before the shuffle that merges the runs needs as much disk space.
    with tuned(
        archive.spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ):
        sorted_runs.write.parquet(path)
    staged = archive.spark.read.parquet(path)
    expected_checksums = _collect_checksums(archive, staged)
    # The partitions are listed again, so this also detects concurrently appended rows.
    if _collect_checksums(archive, archive.read(bins)) != expected_checksums:
        staging_dir.remove()
        raise RuntimeError(f"the rows to merge differ from those in {archive.path}")
    _journal(archive).write(
        {"copy": path, "bins": total_bins, "days": list(map(str, bins))}
    )
    _replace_partitions(archive, staged, total_bins, expected_checksums)
    staging_dir.remove()


def _merge_readings(readings: Table, bins: dict[date, int], _: int) -> dict[date, str]:
    """Hash-partition each day's rows evenly into files and return each day's last file name."""
    snapshot = settle(readings.read(bins))
    expected_checksums = _collect_checksums(readings, snapshot)
    bin_id = _bin_offset(readings, bins) + pmod(
        xxhash64("event_id"), _lookup_by_day(readings, bins)
    )
    repartitioned = snapshot.repartitionById(sum(bins.values()), bin_id.cast("int"))
    replace(readings, sort_by=("charger_id", "session_id", "event_id")).overwrite(
        repartitioned
    )
    if _collect_checksums(readings, readings.read(bins)) != expected_checksums:
        raise RuntimeError(
            f"the merged files of {readings.path} differ from their copy"
        )
    return {
        day: last_file
        for day, *_, last_file in _get_file_stats(readings, bins).collect()
    }


def _compact(
    table: Table,
    merge_fn: MergeFunction,
    target_bytes: int,
    days: Collection[date] | None,
) -> DataFrame:
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    latest_day = max(table.stored_partitions(), default=date.max)
    partition_col = table.partition_by[0]
    stats_before = settle(_get_file_stats(table, days))
    bins, last_files = {}, {}
    for day, file_count, total_bytes, last_file in stats_before.collect():
        target_file_count = -(-total_bytes // target_bytes)
        expected_marker = f"{target_bytes} {last_file}"
        is_eligible = day < latest_day and file_count > target_file_count
        if (
            is_eligible
            and files.read_text(table.spark, _compaction_marker_path(table, day))
            != expected_marker
        ):
            bins[day], last_files[day] = target_file_count, last_file
    if bins:
        last_files |= merge_fn(table, bins, target_bytes) or {}
    for day, last_file in last_files.items():
        files.write_text(
            table.spark,
            _compaction_marker_path(table, day),
            f"{target_bytes} {last_file}",
        )

    stats_after = _get_file_stats(table, days).select(
        partition_col, col("files").alias("files_after")
    )
    return stats_before.join(settle(stats_after), partition_col).select(
        partition_col,
        (col(partition_col) < latest_day).alias("closed"),
        col("files").alias("files_before"),
        col("bytes").alias("bytes_before"),
        "files_after",
    )


def compact_archive(
    archive: Table,
    target_bytes: int = TARGET_BYTES,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Compact closed partitions in ``days`` (default: all) into files of about ``target_bytes``.

    A partition is closed once a later one has rows. Skips the latest partition and any that has few
    enough files or is unchanged since its last compaction. Returns one row per day with
    ``closed``, ``files_before``, ``bytes_before`` and ``files_after``.
    """
    resume_compaction(archive)
    return _compact(archive, _merge_archive, target_bytes, days)


def compact_readings(
    readings: Table,
    target_bytes: int = TARGET_BYTES,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Compact the files that each refresh adds to the readings table, like ``compact_archive``.

    Output files are sorted by charger and session, so a query for one curve skips most of each
    file. Must not run concurrently with a refresh. No recovery journal is kept, since replaying it
    could undo a later refresh; use ``reconcile_derived`` to restore a partition lost during
    Spark's overwrite commit.
    """
    return _compact(readings, _merge_readings, target_bytes, days)
