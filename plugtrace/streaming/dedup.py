"""Exact streaming deduplication, either within a time window or over the full history.

Spark's ``dropDuplicates`` keeps an arbitrary row within a batch and sends all duplicates to one
task. These functions pick the row deterministically and pre-aggregate before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lag, lit, struct
from pyspark.sql.streaming import StreamingQuery

from plugtrace.functions.times import period_number, seconds_between, add_seconds
from plugtrace.operators.live import LIVE_WINDOW_MINUTES
from plugtrace.operators.replays import with_frame_digest
from plugtrace.runtime import settle
from plugtrace.schemas import ARRIVAL, EVENT_COLUMNS, RAW_EVENTS
from plugtrace.sources.tables import Table
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming.batches import Job


def fresh_events_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``drop_recent_replays``."""
    return warehouse.table("fresh_events", f"{RAW_EVENTS}, batch_id bigint", "batch_id")


def dedup_batch_within_window(
    job: Job, frames: DataFrame, batch_id: int, window_minutes: int
) -> DataFrame:
    """Drop frames whose ``digest`` was already seen within the preceding window.

    Each digest's latest arrival time is kept in state until it falls outside the window.
    """
    window_seconds = window_minutes * 60
    value_cols = [name for name in frames.columns if name not in ("digest", *ARRIVAL)]
    # In a window-sized time bucket, every occurrence after the first is a duplicate. Aggregating
    # leaves one row per digest and bucket, regardless of the number of duplicates.
    buckets = frames.groupBy("digest", period_number("ingest_ts", window_seconds)).agg(
        F.min(struct(*ARRIVAL, *value_cols)).alias("first"),
        F.max("ingest_ts").alias("last_ts"),
    )
    buckets = buckets.select("digest", "first", "last_ts").unionByName(
        job.carried_into(batch_id, "digest binary, last_ts timestamp"),
        allowMissingColumns=True,
    )
    digest_window = Window.partitionBy("digest").orderBy("first.ingest_ts", "last_ts")
    buckets = settle(
        buckets.withColumn("last_heard", lag("last_ts").over(digest_window))
    )

    state_cutoff = add_seconds(buckets.agg(F.max("last_ts")).scalar(), -window_seconds)
    job.carry_over(
        buckets.filter(col("last_ts") >= state_cutoff).select("digest", "last_ts"),
        batch_id,
    )
    is_replay = seconds_between("last_heard", "first.ingest_ts") <= window_seconds
    return buckets.filter(
        col("first").isNotNull() & ~is_replay.eqNullSafe(True)
    ).select("first.*")


def drop_recent_replays(
    events: DataFrame,
    warehouse: Warehouse,
    window_minutes: int = LIVE_WINDOW_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate events within the window and append them. Input must be in arrival order."""
    job = Job(warehouse, "drop_recent_replays")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = dedup_batch_within_window(job, batch_df, batch_id, window_minutes)
        fresh_events_table(warehouse).write(
            deduped_df.withColumn("batch_id", lit(batch_id)), regroup=False
        )

    columns = (*EVENT_COLUMNS, "digest")
    return job.start_without_repeats(
        with_frame_digest(events), columns, process_batch, every
    )


def dedup_by_precedence(frames: DataFrame, precedence: Sequence[str]) -> DataFrame:
    """Emit a frame if its ``digest`` is new or it supersedes the previously emitted duplicate.

    The lowest ``precedence`` value wins; ``displaces`` flags superseding rows. Run the result in
    update mode. Digests are never evicted from the state store, as a replay can arrive at any time.
    """
    # In a streaming query this is the batch timestamp, which Spark records in the offset log.
    # It must increase with each batch, so the clock must not move backwards between batches.
    timestamped_df = frames.withColumn("_batch", current_timestamp())
    value_cols = [
        name for name in timestamped_df.columns if name not in ("digest", *precedence)
    ]
    best_per_digest = timestamped_df.groupBy("digest").agg(
        F.min(struct(*precedence, *value_cols)).alias("leader"),
        F.min("_batch").alias("first_batch"),
        F.max("_batch").alias("this_batch"),
    )
    return best_per_digest.filter(col("leader._batch") == col("this_batch")).select(
        "digest",
        *[f"leader.{name}" for name in frames.columns if name != "digest"],
        (col("first_batch") < col("this_batch")).alias("displaces"),
    )
