"""Reports on individual lines and frames."""

from pyspark.sql import DataFrame, SparkSession

from plugtrace.operators import calls, lines, payloads, replays
from plugtrace.runtime import repartition_for_parsing
from plugtrace.sources.snapshot import drop_lines, feed_lines, raw_events


def decode_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each accepted feed line into a protocol frame."""
    feed = feed_lines(spark, folder).select("feed_seq", "line_text")
    return lines.decode_frames(repartition_for_parsing(feed))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rejected log line with its reason, so none is dropped silently."""
    rejected = lines.get_rejected_lines(
        repartition_for_parsing(drop_lines(spark, folder))
    )
    return rejected.select("file_name", "line_no", "reason", "line_text")


def dedup_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate landed frames, keeping the first occurrence."""
    return replays.dedup_frames(raw_events(spark, folder))


def replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each charger's traffic is replayed and how late the duplicates arrive."""
    return replays.audit_replays(raw_events(spark, folder))


def typed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each frame into typed fields, with its payload, event and sample timestamps."""
    return payloads.parse_payloads(raw_events(spark, folder))


def measurands(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the eight measurands from each meter frame."""
    return payloads.measurands(raw_events(spark, folder))


def flatten_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all Calls into one typed table."""
    return payloads.flatten_calls(raw_events(spark, folder))


def call_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Call with the outcome and latency of its reply."""
    return calls.call_replies(raw_events(spark, folder)).drop("unique_id", "ingest_ts")
