"""Link each authorization to its decision, its Start and the energy delivered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from plugtrace.functions.times import SECONDS_PER_HOUR, seconds_between
from plugtrace.operators.calls import call_replies
from plugtrace.operators.ordered import (
    scan_following,
    nearest_non_null,
    split_skewed_groups,
)
from plugtrace.operators.payloads import with_payload_fields
from plugtrace.operators.replays import keep_first_copies, with_frame_digest
from plugtrace.protocol import ACCEPTED, AUTHORIZE, CALL, CALL_ERROR, CALL_RESULT, START
from plugtrace.runtime import settle
from plugtrace.schemas import ARRIVAL

START_TIMEOUT_SECONDS = SECONDS_PER_HOUR

_ID_TAG_KEYS = ("charger_id", "id_tag")


def charge_attempts(
    events: DataFrame,
    sessions: DataFrame,
    timeout_seconds: float = START_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return one row per distinct Authorize, with the stage it reached as its ``outcome``.

    An attempt matches a session if the next use of its tag on that charger is a Start within
    ``timeout_seconds``, so each session matches at most one attempt. A matched attempt is
    ``charged``, or ``started`` if no energy was delivered. An unmatched attempt is ``not_started``
    (despite being accepted), ``refused`` or ``undecided``.
    """
    is_reply = col("msg_type").isin(CALL_RESULT, CALL_ERROR)
    is_attempt = (col("msg_type") == CALL) & (col("action") == AUTHORIZE)
    is_start = col("action") == START
    parsed = with_payload_fields(
        events.filter(is_attempt | is_start | is_reply), "id_tag", "decision"
    )
    frames = settle(keep_first_copies(with_frame_digest(parsed).drop("payload")))

    decisions = call_replies(
        frames.filter(is_attempt | is_reply), own=["id_tag"], theirs=["decision"]
    )
    tag_uses = frames.filter((is_attempt | is_start) & col("id_tag").isNotNull())
    next_use = nearest_non_null(struct(is_start.alias("is_start"), *ARRIVAL))
    with_next_use = scan_following(
        split_skewed_groups(tag_uses, _ID_TAG_KEYS, ARRIVAL),
        _ID_TAG_KEYS,
        ARRIVAL,
        next_use=next_use,
    )
    is_within_timeout = (
        seconds_between("ingest_ts", "next_use.ingest_ts") <= timeout_seconds
    )
    started_attempts = with_next_use.filter(
        is_attempt & col("next_use.is_start") & is_within_timeout
    ).select("event_id", col("next_use.event_id").alias("start_event_id"))
    session_energy = sessions.select(
        "start_event_id", col("total_energy_kwh").alias("energy_kwh")
    )
    outcome = (
        when(col("energy_kwh") > 0, "charged")
        .when(col("start_event_id").isNotNull(), "started")
        .when(col("decision") == ACCEPTED, "not_started")
        .when(col("decision").isNull(), "undecided")
        .otherwise("refused")
    )
    return decisions.join(
        started_attempts.join(session_energy, "start_event_id"), "event_id", "left"
    ).select(
        "event_id",
        *_ID_TAG_KEYS,
        "decision",
        "start_event_id",
        "energy_kwh",
        outcome.alias("outcome")
    )
