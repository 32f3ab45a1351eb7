"""Ingest live feeds and dropped files into the landing table, and copy new rows to the archive."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from plugtrace.plans.archive import archive_new
from plugtrace.plans.landing import (
    land_feed_lines,
    land_files,
    load_log_files,
    sum_line_counts,
)
from plugtrace.plans.loads import FEED, FILES, Load
from plugtrace.runtime import settle
from plugtrace.schemas import EVENT_COLUMNS
from plugtrace.sources.logs import (
    FILES_PER_LOAD,
    LOG_PATTERN,
    list_logs,
    list_existing_files,
)
from plugtrace.sources.tables import Table
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming.batches import Job, batch_name
from plugtrace.streaming.text_feed import TextFeed, consume_text_feed

_FOUND_FILES = "file_name string, scanned_at timestamp, scan_id string, scan string"


def consume_feed(
    feed: DataFrame,
    warehouse: Warehouse,
    source: str = "feed",
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each accepted line of a streaming feed exactly once, and count skipped lines."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        land_feed_lines(warehouse, batch_df, source, batch_name(batch_df, batch_id))

    return Job(warehouse, f"consume_{source}").start(feed, process_batch, every)


def watch_drop_folder(
    folder: str,
    warehouse: Warehouse,
    arrivals: DataFrame | None = None,
    pattern: str = LOG_PATTERN,
    every: str | None = None,
    files_per_load: int = FILES_PER_LOAD,
    writer: str = "drop_folder",
) -> StreamingQuery:
    """Watch a folder and ingest each matching file exactly once, identifying files by name.

    Files must appear atomically, via a rename. Their frames use the file's ``dropped_ts`` from
    ``arrivals`` as ``ingest_ts``, falling back to the time of the scan that discovered it.

    Spark's file source does not report empty or hidden files, so the stream is only a trigger.
    Each scan persists its file listing, which is reused on retry, and ingests it in loads of
    ``files_per_load`` files.
    """
    spark = warehouse.spark
    job = Job(warehouse, f"scan_{writer}")
    manifest = Table(spark, f"{job.folder}/found", _FOUND_FILES, ("scan",))

    def filter_unprocessed(file_names: DataFrame) -> DataFrame:
        receipts = warehouse.receipts.read([FILES])
        return file_names.join(receipts, col("file_name") == col("source"), "left_anti")

    def scan_and_ingest(scan_id: str) -> None:
        is_current_scan = col("scan_id") == scan_id
        if manifest.read().filter(is_current_scan).isEmpty():
            new_files = filter_unprocessed(list_logs(spark, folder, pattern))
            scan_metadata = {"scanned_at": current_timestamp(), "scan_id": lit(scan_id)}
            manifest.write(new_files.withColumns(scan_metadata | {"scan": lit("last")}))

        pending_files = settle(
            filter_unprocessed(manifest.read().filter(is_current_scan))
        )
        scanned_at = pending_files.agg(F.min("scanned_at")).scalar()
        last_file_name = ""
        file_names = pending_files.select("file_name").orderBy("file_name")
        while file_batch := file_names.filter(col("file_name") > last_file_name).take(
            files_per_load
        ):
            last_file_name = file_batch[-1].file_name
            load_id = (
                f"{scan_id}-{hashlib.sha256(last_file_name.encode()).hexdigest()[:16]}"
            )
            if paths := list_existing_files(
                spark, folder, [file.file_name for file in file_batch]
            ):
                land_files(
                    Load(warehouse, FILES, writer, load_id), paths, scanned_at, arrivals
                )

    return job.start_ticking(scan_and_ingest, every)


def run_writer(
    name: str,
    source: DataFrame | TextFeed | Sequence[str],
    warehouse: Warehouse,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Ingest a stream of feed lines, a text feed or a list of log files as the named writer.

    Writers with distinct names can run concurrently, in any process, without blocking each other.
    Each can stop, fail and resume independently. Returns the writer's cumulative ingested,
    skipped and total line counts.
    """
    kind = FEED
    if isinstance(source, DataFrame):
        consume_feed(source, warehouse, name).awaitTermination()
    elif isinstance(source, TextFeed):
        consume_text_feed(source, warehouse, name).awaitTermination()
    else:
        kind = FILES
        load_log_files(warehouse, source, arrivals, name)
    return sum_line_counts(
        warehouse.receipts.below(kind, name), lit(name).alias("writer")
    )


def archive_landed(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Append to the archive incrementally, reading only rows ingested since the last run."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        archive_new(batch_df, warehouse.archive)

    # Prune columns here, since a batch computes every column of its stream even if unused.
    landing_stream = warehouse.landing.stream().select(*EVENT_COLUMNS)
    return Job(warehouse, "archive_landed").start(landing_stream, process_batch, every)
