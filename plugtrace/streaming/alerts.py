"""Alerts for missing messages. Both jobs expect events in arrival order and use ingestion time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lead, lit
from pyspark.sql.streaming import StreamingQuery

from plugtrace.functions.times import (
    SECONDS_PER_HOUR,
    period_number,
    seconds_between,
    utc_day,
)
from plugtrace.operators.calls import (
    CALL_COLUMNS,
    REPLY_TIMEOUT_SECONDS,
    UNANSWERED,
    call_replies,
)
from plugtrace.operators.live import get_lookback_cutoff
from plugtrace.protocol import CALL
from plugtrace.runtime import settle
from plugtrace.sources.tables import Table
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming.batches import Job

SILENCE_SECONDS = 12 * SECONDS_PER_HOUR

_CALLS_SCHEMA = "event_id bigint, charger_id string, unique_id string, action string, ingest_ts timestamp"
_LAST_SEEN_SCHEMA = "charger_id string, last_seen timestamp, is_alerted boolean"


def unanswered_calls_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``alert_unanswered_calls``."""
    return warehouse.table(
        "unanswered_calls", f"{_CALLS_SCHEMA}, batch_id bigint", "batch_id"
    )


def silences_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``alert_silences``, partitioned by the day each silence began."""
    schema = "charger_id string, last_seen timestamp, back_at timestamp, day date"
    return warehouse.table("silence_alerts", schema, "day")


def alert_unanswered_calls(
    events: DataFrame,
    warehouse: Warehouse,
    within_seconds: float = REPLY_TIMEOUT_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per Call that times out without a reply. Pending Calls are kept in state."""
    job = Job(warehouse, "alert_unanswered_calls")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_calls = job.carried_into(batch_id, _CALLS_SCHEMA).withColumn(
            "msg_type", lit(CALL)
        )
        messages = batch_df.unionByName(pending_calls)
        outcomes = call_replies(messages, within_seconds)
        unanswered = settle(
            outcomes.filter(col("outcome") == UNANSWERED).select(*CALL_COLUMNS)
        )
        is_timed_out = col("ingest_ts") < get_lookback_cutoff(
            messages, within_seconds / 60
        )
        alerts = unanswered.filter(is_timed_out).withColumn("batch_id", lit(batch_id))
        unanswered_calls_table(warehouse).write(alerts)
        job.carry_over(unanswered.filter(~is_timed_out), batch_id)

    return job.start_without_repeats(
        events, (*CALL_COLUMNS, "msg_type"), process_batch, every
    )


def alert_silences(
    events: DataFrame,
    warehouse: Warehouse,
    silence_seconds: int = SILENCE_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Alert when a charger is silent beyond ``silence_seconds``; update the alert on recovery."""
    job = Job(warehouse, "alert_silences")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Gaps within a time bucket cannot exceed the threshold, so only its min and max matter.
        spans = batch_df.groupBy(
            "charger_id", period_number("ingest_ts", silence_seconds)
        ).agg(
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
        spans = spans.select("charger_id", "first_seen", "last_seen").unionByName(
            job.carried_into(batch_id, _LAST_SEEN_SCHEMA), allowMissingColumns=True
        )
        charger_window = Window.partitionBy("charger_id").orderBy(
            asc_nulls_first("first_seen")
        )
        gaps = settle(
            spans.withColumn("back_at", lead("first_seen").over(charger_window))
        )

        gap_end = coalesce("back_at", gaps.agg(F.max("last_seen")).scalar())
        is_silence = seconds_between("last_seen", gap_end) > silence_seconds
        is_ongoing = col("back_at").isNull()
        needs_upsert = ~(is_ongoing & col("is_alerted").eqNullSafe(True))
        alerts = gaps.filter(is_silence & needs_upsert).withColumn(
            "day", utc_day("last_seen")
        )
        silences_table(warehouse).upsert(alerts, ["charger_id", "last_seen"])
        next_state = gaps.filter(is_ongoing).withColumn("is_alerted", is_silence)
        job.carry_over(
            next_state.select("charger_id", "last_seen", "is_alerted"), batch_id
        )

    return job.start_without_repeats(
        events, ("charger_id", "ingest_ts"), process_batch, every
    )
