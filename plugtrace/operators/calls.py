"""Match Calls to their replies, even when message ids are reused."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from plugtrace.functions.times import seconds_between
from plugtrace.operators.ordered import (
    scan_following,
    nearest_non_null,
    split_skewed_groups,
)
from plugtrace.protocol import CALL, CALL_ERROR, CALL_RESULT
from plugtrace.schemas import ARRIVAL, MESSAGE

REPLY_TIMEOUT_SECONDS = 60
UNANSWERED = "unanswered"
CALL_COLUMNS = ("event_id", "charger_id", "unique_id", "action", "ingest_ts")


def call_replies(
    events: DataFrame,
    timeout_seconds: float = REPLY_TIMEOUT_SECONDS,
    own: Sequence[str] = (),
    theirs: Sequence[str] = (),
) -> DataFrame:
    """Return every Call with the outcome, id and latency of its first reply, if within the timeout.

    ``own`` lists extra columns to select from the Call, and ``theirs`` those from its reply.
    """
    msg_type = col("msg_type")
    messages = events.filter(msg_type.isin(CALL, CALL_RESULT, CALL_ERROR))
    messages = messages.select(*CALL_COLUMNS, msg_type, *own, *theirs)
    next_reply = nearest_non_null(
        when(msg_type != CALL, struct("msg_type", *ARRIVAL, *theirs))
    )
    blocks = split_skewed_groups(messages, MESSAGE, ARRIVAL)
    matched = scan_following(blocks, MESSAGE, ARRIVAL, reply=next_reply)

    latency = seconds_between("ingest_ts", "reply.ingest_ts")
    is_within_timeout = latency <= timeout_seconds
    reply_outcome = when(col("reply.msg_type") == CALL_RESULT, "result").otherwise(
        "error"
    )
    return matched.filter(msg_type == CALL).select(
        *CALL_COLUMNS,
        when(is_within_timeout, reply_outcome).otherwise(UNANSWERED).alias("outcome"),
        when(is_within_timeout, col("reply.event_id")).alias("reply_event_id"),
        when(is_within_timeout, latency).alias("latency_seconds"),
        *own,
        *[when(is_within_timeout, col("reply")[name]).alias(name) for name in theirs],
    )
