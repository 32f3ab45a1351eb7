"""Deduplicate frames so that replays are not double counted.

Rows are duplicates if charger, type, id and action match and their payloads are equal as JSON
values. A 16-byte digest of these fields is the deduplication key, so payloads need not be shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    substring,
    to_json,
    unhex,
)

from plugtrace.functions.json_values import EMPTY_OBJECT
from plugtrace.functions.times import seconds_between
from plugtrace.operators.payloads import with_payload_fields
from plugtrace.schemas import EVENT_COLUMNS

_DIGEST_BYTES = 16


def with_frame_digest(events: DataFrame, *fields: str) -> DataFrame:
    """Add the deduplication key ``digest`` and the named payload fields in a single parse."""
    msg_type = col("msg_type").cast("string")
    envelope = to_json(array("charger_id", msg_type, "unique_id", "action"))
    canonical_frame = concat(envelope, coalesce("canonical_payload", lit(EMPTY_OBJECT)))
    digest = substring(unhex(sha2(canonical_frame, 256)), 1, _DIGEST_BYTES)
    parsed = with_payload_fields(events, *fields, "canonical_payload")
    return parsed.select(*events.columns, *fields, digest.alias("digest"))


def keep_first_copies(hashed_frames: DataFrame) -> DataFrame:
    """Deduplicate frames by ``digest``, keeping the row with the lowest event id."""
    # Spark also applies this limit before the shuffle, so each task sends at most one row per frame.
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("event_id"))
    return (
        hashed_frames.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .drop("copy_no", "digest")
    )


def dedup_frames(events: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate frames, keeping the first copy, and add the named payload ``fields``."""
    return keep_first_copies(with_frame_digest(events.select(*EVENT_COLUMNS), *fields))


def audit_replays(events: DataFrame) -> DataFrame:
    """Compute replay counts and the maximum replay delay for each charger."""
    frame_stats = (
        with_frame_digest(events)
        .groupBy("charger_id", "digest")
        .agg(
            count("*").alias("copies"),
            seconds_between(F.min("ingest_ts"), F.max("ingest_ts")).alias("spread"),
        )
    )
    return frame_stats.groupBy("charger_id").agg(
        F.sum("copies").alias("landed"),
        count("*").alias("distinct_frames"),
        (F.sum("copies") - count("*")).alias("replays"),
        F.max("copies").alias("max_copies"),
        F.max("spread").alias("max_replay_seconds"),
    )
