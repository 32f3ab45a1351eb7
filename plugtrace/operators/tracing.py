"""Sessionize Starts, Stops and meter frames into charging sessions.

The protocol has no session id. A Start has a connector but no transaction id, its reply has the
id, and a Stop has the id but no connector. Three as-of lookups, in arrival order, link them:

1. a reply takes the connector of the latest Start with its message id;
2. a Stop takes the connector of the latest such reply with its transaction id;
3. a Stop or meter frame belongs to the latest Start on its connector, unless a Stop came since.

No lookup depends on a later one, so each uses a window function instead of a sequential loop.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    every,
    lit,
    max_by,
    struct,
    when,
)

from plugtrace.functions.payload import may_have_member
from plugtrace.functions.times import format_day, utc_day
from plugtrace.operators.matching import bloom_semi_join
from plugtrace.operators.ordered import (
    BLOCK_COLUMN,
    scan_following,
    scan_preceding,
    nearest_non_null,
    split_skewed_groups,
)
from plugtrace.operators.payloads import CURVE_MEASURES, event_time, filter_by_action
from plugtrace.operators.replays import dedup_frames, keep_first_copies
from plugtrace.protocol import METER_VALUES, START, STOP
from plugtrace.runtime import broadcast_if_small, settle, settling
from plugtrace.schemas import ARRIVAL, CONNECTOR, MESSAGE, TRANSACTION

SESSION_ACTIONS = (START, STOP, METER_VALUES)
_BOUNDARY_FIELDS = ("connector_id", "transaction_id", "reason", "payload_time")
_METER_FIELDS = ("connector_id", "payload_time", "meter_time", *CURVE_MEASURES)
SESSION_FIELDS = tuple(dict.fromkeys(_BOUNDARY_FIELDS + _METER_FIELDS))


def is_session_frame() -> Column:
    """Return whether a parsed frame can affect a session."""
    action = col("action")
    return coalesce(action.isin(*SESSION_ACTIONS), col("transaction_id").isNotNull())


def _may_be_start_reply() -> Column:
    return col("action").isNull() & may_have_member("transactionId")


def may_be_session_frame() -> Column:
    """Return whether a raw event might affect a session, without parsing its payload."""
    return col("action").isin(*SESSION_ACTIONS) | _may_be_start_reply()


def extract_boundary_frames(events: DataFrame) -> DataFrame:
    """Parse, deduplicate and materialize Starts, their replies and Stops, dropping raw payloads."""
    candidates = events.filter(col("action").isin(START, STOP) | _may_be_start_reply())
    frames = dedup_frames(candidates, *_BOUNDARY_FIELDS).filter(is_session_frame())
    return split_skewed_chargers(frames.drop("msg_type", "payload"))


def distinct_session_frames(
    events: DataFrame, *meter_fields: str, days: Collection[date] | None = None
) -> DataFrame:
    """Materialize deduplicated Starts, resolved Stops and meter frames, dropping raw payloads.

    Meter frames make up most of the rows, so they are unioned in only after Stops are resolved. If
    ``days`` is set, only sessions starting on those days are guaranteed all their meter frames.
    """

    def dedup_meter_frames(df: DataFrame) -> DataFrame:
        return dedup_frames(df, *_METER_FIELDS, *meter_fields).drop(
            "msg_type", "payload"
        )

    meter_frames = filter_by_action(events, METER_VALUES)
    if days is None:
        with settling(dedup_meter_frames(meter_frames)) as parse_future:
            boundaries = _resolve_boundary_connectors(events)
        parsed = parse_future.result()
    else:
        boundaries = _resolve_boundary_connectors(events)
        parsed = settle(
            dedup_meter_frames(
                filter_meter_frames_for_days(meter_frames, boundaries, days)
            )
        )
    return parsed.unionByName(boundaries.drop(BLOCK_COLUMN), allowMissingColumns=True)


def _resolve_boundary_connectors(events: DataFrame) -> DataFrame:
    boundaries = extract_boundary_frames(events)
    return settle(
        filter_by_action(boundaries, START).unionByName(resolve_stops(boundaries))
    )


def filter_meter_frames_for_days(
    meter_frames: DataFrame, boundaries: DataFrame, days: Collection[date]
) -> DataFrame:
    """Prefilter raw meter frames, without parsing, to those that sessions on ``days`` may need.

    Keeps frames that arrived between their charger's first selected Start and the end of its last
    selected session. A frame outside that range is also kept if its message id and event id show
    it could be an earlier copy of one in range, so deduplication stays exact. Message ids are
    matched with a Bloom filter; false positives only add parsing work.
    """
    ingest_ts = col("ingest_ts")
    ended_at = col("ended_at")
    with_end_times = scan_following(
        boundaries, CONNECTOR, ARRIVAL, ended_at=nearest_non_null(ingest_ts)
    )
    is_selected_day = format_day(utc_day(event_time())).isin(
        [day.isoformat() for day in days]
    )
    selected_starts = filter_by_action(with_end_times, START).filter(is_selected_day)
    time_ranges = selected_starts.groupBy("charger_id").agg(
        F.min(ingest_ts).alias("began_at"),
        when(every(ended_at.isNotNull()), F.max(ended_at)).alias("ended_at"),
    )
    in_range = meter_frames.join(
        broadcast_if_small(settle(time_ranges)), "charger_id"
    ).filter(ingest_ts.between(col("began_at"), coalesce(ended_at, ingest_ts)))
    in_range_keys = settle(in_range.select(*MESSAGE, "event_id"))
    max_event_id = lit(in_range_keys.agg(F.max("event_id")).first()[0])
    return bloom_semi_join(
        meter_frames.filter(col("event_id") <= max_event_id), in_range_keys, MESSAGE
    )


def split_skewed_chargers(frames: DataFrame) -> DataFrame:
    """Materialize parsed frames and split skewed chargers into blocks that all lookups can use."""
    return split_skewed_groups(settle(frames), ["charger_id"], ARRIVAL)


def link_replies_to_connectors(frames: DataFrame) -> DataFrame:
    """Return the replies that map a transaction id to a connector, with ``connector_id`` set."""
    action = col("action")
    # Wrap in a struct so a Start with a null connector still masks earlier Starts.
    latest_start = nearest_non_null(when(action == START, struct("connector_id")))
    starts_and_replies = frames.filter(action.isNull() | (action == START))
    replies = scan_preceding(
        starts_and_replies, MESSAGE, ARRIVAL, _start=latest_start
    ).filter(action.isNull())
    linked = replies.withColumn("connector_id", col("_start.connector_id")).drop(
        "_start"
    )
    return linked.filter(col("connector_id").isNotNull())


def assign_stop_connectors(frames: DataFrame) -> DataFrame:
    """Given linked replies and Stops, return each Stop with its transaction's connector or null."""
    reply_connector = nearest_non_null(
        when(col("action").isNull(), col("connector_id"))
    )
    stops = filter_by_action(
        scan_preceding(frames, TRANSACTION, ARRIVAL, connector_id=reply_connector), STOP
    )
    # A lookup over blocks scans its input twice; materialize so chained lookups don't compound it.
    return settle(stops) if BLOCK_COLUMN in stops.columns else stops


def resolve_stops(frames: DataFrame) -> DataFrame:
    """Return each Stop with its transaction's connector, or a null connector if unknown."""
    return assign_stop_connectors(
        link_replies_to_connectors(frames).unionByName(filter_by_action(frames, STOP))
    )


def assign_sessions(frames: DataFrame) -> DataFrame:
    """Add ``start_event_id`` and ``start_time`` to Starts, resolved Stops and meter frames.

    Both are null where no session was open on the frame's connector.
    """
    action = col("action")
    session_start = when(
        action == START, struct("event_id", event_time().alias("time"))
    )
    boundary = nearest_non_null(
        when(action.isin(START, STOP), struct(session_start.alias("opened")))
    )
    session = coalesce(session_start, "_boundary.opened")
    return (
        scan_preceding(frames, CONNECTOR, ARRIVAL, _boundary=boundary)
        .withColumns(
            {"start_event_id": session["event_id"], "start_time": session["time"]}
        )
        .drop("_boundary", BLOCK_COLUMN)
    )


def sessionize_frames(frames: DataFrame) -> DataFrame:
    """Assign sessions to the output of ``distinct_session_frames``."""
    return assign_sessions(split_skewed_groups(frames, CONNECTOR, ARRIVAL))


def sessionize_events(events: DataFrame, *meter_fields: str) -> DataFrame:
    """Deduplicate and sessionize the Starts, Stops and meter frames in raw events."""
    return sessionize_frames(distinct_session_frames(events, *meter_fields))


def sessionize_hashed_frames(hashed_frames: DataFrame) -> DataFrame:
    """Like ``sessionize_events``, for frames that already have a digest and ``SESSION_FIELDS``."""
    return sessionize_distinct_frames(
        keep_first_copies(hashed_frames.filter(is_session_frame()))
    )


def sessionize_distinct_frames(session_frames: DataFrame) -> DataFrame:
    """Like ``sessionize_hashed_frames``, for session frames that are already deduplicated."""
    frames = split_skewed_chargers(session_frames)
    start_and_meter_frames = filter_by_action(frames, START, METER_VALUES)
    return assign_sessions(start_and_meter_frames.unionByName(resolve_stops(frames)))


def transaction_balance(sessionized: DataFrame) -> DataFrame:
    """Reconcile each charger's Start and Stop counts against unclosed sessions and orphans."""
    is_start = col("action") == START
    is_stop = col("action") == STOP
    is_orphan = col("start_event_id").isNull()
    has_open_session = max_by(is_start, when(is_start | is_stop, struct(*ARRIVAL)))
    counts = {
        "starts": count_if(is_start),
        "stops": count_if(is_stop),
        "still_open": when(has_open_session, 1).otherwise(0),
        "orphan_stops": count_if(is_stop & is_orphan),
        "orphan_meter_values": count_if((col("action") == METER_VALUES) & is_orphan),
    }
    per_connector = sessionized.groupBy(*CONNECTOR).agg(
        *[c.alias(name) for name, c in counts.items()]
    )
    per_charger = per_connector.groupBy("charger_id").agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    completed = col("stops") - col("orphan_stops")
    return per_charger.select(
        "charger_id",
        "starts",
        "stops",
        (col("starts") - col("stops")).alias("delta"),
        completed.alias("completed"),
        (col("starts") - completed - col("still_open")).alias("superseded"),
        "still_open",
        "orphan_stops",
        "orphan_meter_values",
    )
