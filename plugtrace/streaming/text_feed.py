"""Consume a plain text feed in line order, by segment name and byte offset.

Spark's file source reads each file once, in modification-time order, so it would miss appended
lines and reorder a backlog. Here the stream only acts as a trigger, and a constant-size cursor
tracks the read offset. Each batch writes its byte ranges to a write-ahead record before ingesting
them, so a restart completes the same batch first.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from time import time_ns

from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from plugtrace.plans.landing import land_lines
from plugtrace.plans.loads import FEED, Load
from plugtrace.sources import files
from plugtrace.sources.logs import (
    FILES_PER_LOAD,
    ByteRange,
    list_logs,
    read_byte_ranges,
)
from plugtrace.sources.marks import DurableRecord
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming.batches import Job

BYTES_PER_BATCH = 16 << 30

_VISIBLE_FILES_GLOB = "[!_.]*"


@dataclass(frozen=True)
class _FeedOffset:
    """The feed's read position once the ``pending`` byte ranges are ingested as ``load_id``."""

    segment: str = ""
    offset: int = 0
    is_closed: bool = False
    frames: int = 0
    landed_micros: int = 0
    load_id: str = ""
    pending: Sequence[Sequence] = ()


@dataclass(frozen=True)
class TextFeed:
    """An append-only file of UTF-8 lines, or a folder of such segments ordered by name.

    Only the last segment may grow, and no new segment may sort before it. A final line without a
    newline is treated as incomplete, unless the feed is ``finished``. Each batch is limited to
    ``max_segments`` and ``max_bytes``; any backlog is processed immediately in further batches.
    """

    path: str
    finished: bool = False
    max_segments: int = FILES_PER_LOAD
    max_bytes: int = BYTES_PER_BATCH


def _plan_next_batch(
    warehouse: Warehouse, feed: TextFeed, cursor: _FeedOffset
) -> tuple[_FeedOffset, bool]:
    """Return the cursor advanced by one batch, and whether unread data remains."""
    listing = list_logs(warehouse.spark, feed.path, _VISIBLE_FILES_GLOB)
    remaining_files = listing.filter(col("file_name") >= cursor.segment).orderBy(
        "file_name"
    )
    # Take two extra segments: the cursor's current one, which may be closed, and one to look ahead.
    segments = remaining_files.take(feed.max_segments + 2)
    is_single_file = files.is_file(warehouse.spark, feed.path)
    byte_budget = feed.max_bytes
    for position, (name, size) in enumerate(segments, start=1):
        is_current = name == cursor.segment
        start = cursor.offset if is_current else 0
        is_closed = is_current and cursor.is_closed
        if size < start or (is_closed and size > start):
            raise ValueError(
                f"{name} has {size} bytes, but was consumed as having {start}"
            )
        is_complete = feed.finished or position < len(segments)
        if is_closed or (size == start and not is_complete):
            continue
        if byte_budget == 0 or len(cursor.pending) == feed.max_segments:
            return cursor, True
        stop = min(size, start + byte_budget)
        path = feed.path if is_single_file else f"{feed.path}/{name}"
        closes_segment = is_complete and stop == size
        byte_budget = byte_budget - (stop - start)
        pending = (*cursor.pending, ByteRange(path, start, stop, closes_segment))
        cursor = replace(
            cursor, segment=name, offset=stop, is_closed=closes_segment, pending=pending
        )
        if stop < size:
            return cursor, True
    return cursor, False


def consume_text_feed(
    feed: TextFeed | str,
    warehouse: Warehouse,
    source: str = "feed",
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each accepted line of a text feed exactly once and in order, and count skipped lines.

    ``source_seq`` numbers frames from 1 across the whole feed. ``ingest_ts`` is the batch
    timestamp, which never decreases even if the system clock is set back.
    """
    feed = TextFeed(feed) if isinstance(feed, str) else feed
    job = Job(warehouse, f"consume_text_{source}")
    checkpoint = DurableRecord(warehouse.spark, f"{job.folder}/cursor")

    def ingest_pending(cursor: _FeedOffset) -> _FeedOffset:
        if not cursor.pending:
            return cursor
        lines = read_byte_ranges(
            warehouse.spark, [ByteRange(*fields) for fields in cursor.pending], source
        )
        load = Load(warehouse, FEED, source, cursor.load_id)
        ingest_ts = timestamp_micros(lit(cursor.landed_micros))
        frame_count = land_lines(load, lines, ingest_ts, frames_before=cursor.frames)
        cursor = replace(cursor, frames=cursor.frames + frame_count, pending=())
        checkpoint.write(asdict(cursor))
        return cursor

    def process_available(_: str) -> None:
        cursor = ingest_pending(_FeedOffset(**checkpoint.read()))
        has_more = True
        while has_more:
            cursor, has_more = _plan_next_batch(warehouse, feed, cursor)
            if cursor.pending:
                now_micros = max(cursor.landed_micros, time_ns() // 1_000)
                cursor = replace(
                    cursor, landed_micros=now_micros, load_id=f"text-{uuid.uuid4().hex}"
                )
                checkpoint.write(asdict(cursor))
                cursor = ingest_pending(cursor)

    return job.start_ticking(process_available, every)
