"""Row-by-row reference implementations of line decoding, payload parsing and sessionization."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from functools import cached_property

from plugtrace.protocol import MEASURANDS
from plugtrace.schemas import EVENT_COLUMNS, SESSIONS, column_names

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def select_columns(row, *columns, **extra_columns):
    return {column: row[column] for column in columns} | extra_columns


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups.values()


def sort_rows(rows, *columns, reverse=False):
    return sorted(
        rows, key=lambda row: [row[column] for column in columns], reverse=reverse
    )


def non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def mean(values):
    return Fraction(sum(values)) / len(values) if values else None


def round_exact(value, places):
    return None if value is None else round(Fraction(value), places)


def seconds(start, end):
    if start is None or end is None:
        return None
    return Fraction((end - start) // timedelta(microseconds=1), 10**6)


def floor_time(timestamp, interval):
    return EPOCH + (timestamp - EPOCH) // interval * interval


def _reject_json_constant(constant):
    raise ValueError(constant)


def decode(line):
    """Return the decoded frame, the skip reason for an invalid line, or None for a blank line."""
    if not line.strip():
        return None
    charger_id, separator, body = line.strip().partition(" : ")
    if not separator:
        return "no_separator"
    try:
        items = json.loads(body.strip(), parse_constant=_reject_json_constant)
    except ValueError:
        return "bad_json"
    if not isinstance(items, list) or len(items) < 3:
        return "not_a_frame"
    if type(items[0]) is not int or items[0] not in (2, 3, 4):
        return "bad_type"
    match items:
        case [2, unique_id, action, payload, *_]:
            pass
        case [3, unique_id, payload, *_] | [4, unique_id, _, _, payload, *_]:
            action = None
        case _:
            return "too_short"
    return {
        "charger_id": charger_id.strip(),
        "msg_type": items[0],
        "unique_id": str(unique_id),
        "action": None if action is None else str(action),
        "payload": json.dumps(payload if isinstance(payload, dict) else {}),
    }


def parse_timestamp(text):
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?"
    if not isinstance(text, str) or not re.fullmatch(pattern, text):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_number(value):
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value
    ):
        return Fraction(value) if math.isfinite(float(value)) else None
    return Fraction(value) if type(value) in (int, Fraction) else None


def _to_hashable(value):
    if isinstance(value, dict):
        return frozenset((key, _to_hashable(item)) for key, item in value.items())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return (bool, value) if isinstance(value, bool) else value


def _typed_or_default(value, expected_type, default=None):
    return value if type(value) is expected_type else default


def typed(event):
    """Return the event with its parsed payload fields and a ``frame`` deduplication key."""
    try:
        payload = json.loads(
            event["payload"], parse_float=Fraction, parse_constant=_reject_json_constant
        )
    except ValueError:
        payload = None
    payload = _typed_or_default(payload, dict, {})
    entries = [
        entry
        for entry in _typed_or_default(payload.get("meterValue"), list, [])
        if type(entry) is dict
    ]
    raw_samples = [
        item
        for entry in entries
        for item in _typed_or_default(entry.get("sampledValue"), list, [])
    ]
    samples = [item for item in raw_samples if type(item) is dict]
    raw_timestamp = payload.get("timestamp")
    payload_time = parse_timestamp(
        payload.get("currentTime") if raw_timestamp in (None, "") else raw_timestamp
    )
    meter_time = next(
        filter(None, (parse_timestamp(entry.get("timestamp")) for entry in entries)),
        None,
    )
    measurements = {
        column: next(
            (
                parse_number(s.get("value"))
                for s in samples
                if s.get("measurand") == measurand
            ),
            None,
        )
        for column, measurand in MEASURANDS.items()
    }
    envelope = (
        event["charger_id"],
        event["msg_type"],
        event["unique_id"],
        event["action"],
    )
    return {
        **event,
        **measurements,
        "frame": (envelope, _to_hashable(payload)),
        "connector_id": _long_or_none(payload.get("connectorId")),
        "transaction_id": _long_or_none(payload.get("transactionId")),
        "status": _typed_or_default(payload.get("status"), str),
        "error_code": _typed_or_default(payload.get("errorCode"), str),
        "reason": _typed_or_default(payload.get("reason"), str),
        "meter_context": (
            _typed_or_default(samples[0].get("context"), str) if samples else None
        ),
        "stated_time": parse_timestamp(raw_timestamp),
        "payload_time": payload_time,
        "event_time": payload_time or event["ingest_ts"],
        "sample_time": meter_time or payload_time or event["ingest_ts"],
        "timestamp": payload_time or meter_time,
        "ingest_day": event["ingest_ts"].date(),
    }


def _long_or_none(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def filter_by_action(events, action):
    return [event for event in events if event["action"] == action]


def select_event_columns(events):
    return [select_columns(event, *EVENT_COLUMNS) for event in events]


def deduplicate_events(events, precedence=("event_id",)):
    return [
        sort_rows(duplicates, *precedence)[0]
        for duplicates in group_rows(events, "frame")
    ]


def sort_by_arrival(events):
    return sort_rows(events, "ingest_ts", "event_id")


def clock(events):
    return max(
        non_null_values(events, "payload_time") or non_null_values(events, "ingest_ts"),
        default=None,
    )


def _latest(history, **filters):
    return next(
        (row for row in reversed(history) if select_columns(row, *filters) == filters),
        None,
    )


def trace_session_frames(events, precedence=("event_id",)):
    """Sessionize by scanning each charger's history backwards.

    Return the sessionized frames and the replies that link transactions to connectors.
    """
    sessionized, all_links = [], []
    for frames in group_rows(
        sort_by_arrival(deduplicate_events(events, precedence)), "charger_id"
    ):
        boundaries, links = [], []
        for frame in frames:
            action = frame["action"]
            if action is None and frame["transaction_id"] is not None:
                request = _latest(
                    boundaries, action="StartTransaction", unique_id=frame["unique_id"]
                )
                if request and request["connector_id"] is not None:
                    links.append(frame | select_columns(request, "connector_id"))
            if action == "StopTransaction":
                link = _latest(links, transaction_id=frame["transaction_id"])
                frame = frame | {"connector_id": link and link["connector_id"]}
            if action in ("StartTransaction", "StopTransaction", "MeterValues"):
                last_boundary = _latest(boundaries, connector_id=frame["connector_id"])
                start = frame if action == "StartTransaction" else last_boundary
                is_open = start is not None and start["action"] == "StartTransaction"
                sessionized.append(
                    frame | {"start_event_id": start["event_id"] if is_open else None}
                )
                if action != "MeterValues":
                    boundaries.append(frame)
        all_links += links
    return sessionized, all_links


def sessions(events, sites=None, precedence=("event_id",)):
    """Return one row per session, including its meter frames (``meters``) and all ``frames``."""
    now, result = clock(events), []
    session_frames = [
        frame
        for frame in trace_session_frames(events, precedence)[0]
        if frame["start_event_id"] is not None
    ]
    for frames in group_rows(session_frames, "start_event_id"):
        start = frames[0]
        meter_frames = filter_by_action(frames, "MeterValues")
        stop = next(iter(filter_by_action(frames, "StopTransaction")), {})
        start_time = start["event_time"]
        duration = seconds(start["event_time"], stop.get("event_time"))
        powers = non_null_values(meter_frames, "power_kw")
        registers = non_null_values(meter_frames, "energy_register_kwh")
        estimated_kwh = (mean(powers) or 0) * duration / 3600 if stop else None
        result.append(
            select_columns(
                start,
                "start_event_id",
                "charger_id",
                "connector_id",
                session_id=f"{start['charger_id']}|{start['connector_id']}|{start_time.isoformat()}",
                site_id=(sites or {}).get(start["charger_id"]),
                status=(
                    "completed"
                    if stop
                    else "active" if now - start_time <= HOUR else "incomplete"
                ),
                start_time=start_time,
                end_time=stop.get("event_time"),
                duration=duration,
                total_energy_kwh=(
                    max(registers[-1] - registers[0], 0) if registers else estimated_kwh
                ),
                avg_power=mean(powers) or 0,
                peak_power=max(powers, default=0),
                event_count=len(frames),
                stop_reason=stop.get("reason"),
                day=start_time.date(),
                meters=meter_frames,
                frames=frames,
            )
        )
    return result


def select_session_columns(full_sessions):
    return [
        select_columns(session, *column_names(SESSIONS)) for session in full_sessions
    ]


def readings(full_sessions):
    return [
        select_columns(session, "session_id", "charger_id", "connector_id", "day")
        | select_columns(
            meter_frame, "event_id", "power_kw", "soc_pct", "energy_register_kwh"
        )
        | {"timestamp": meter_frame["sample_time"]}
        for session in full_sessions
        for meter_frame in session["meters"]
    ]


def is_fault(event):
    reports_error = (
        event["error_code"] not in (None, "", "NoError")
        and event["stated_time"] is not None
    )
    return event["action"] == "StatusNotification" and reports_error


def faults(events):
    return [
        event | {"fault_time": event["stated_time"], "day": event["stated_time"].date()}
        for event in filter(is_fault, events)
    ]


class ParsedSnapshot:
    """The parsed snapshot from which all expected results are computed."""

    @cached_property
    def events(self):
        return [typed(event) for event in self.table("raw_events")]

    @cached_property
    def sites(self):
        return {
            row["charger_id"]: row["site_id"] for row in self.table("charger_sites")
        }

    @cached_property
    def distinct(self):
        return deduplicate_events(self.events)

    @cached_property
    def sessions(self):
        return sessions(self.events, self.sites)

    @cached_property
    def newest(self):
        return max(non_null_values(self.events, "ingest_ts"), default=None)
