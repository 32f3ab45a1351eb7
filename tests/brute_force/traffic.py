"""Expected per-frame views and traffic profiles."""

import math
from collections import Counter
from datetime import timedelta

from plugtrace.protocol import MEASURANDS
from tests.brute_force import basics
from tests.brute_force.basics import (
    non_null_values,
    group_rows,
    filter_by_action,
    mean,
    sort_rows,
    select_columns,
    select_event_columns,
    seconds,
)

_FIELDS = ("connector_id", "transaction_id", "status", "error_code", "reason")


def percentile(values, percent):
    return sorted(values)[-(-len(values) * percent // 100) - 1] if values else None


def _count_by_value(rows, column, count_column):
    return [
        {column: value, count_column: n}
        for value, n in Counter(row[column] for row in rows).items()
    ]


def shape(events):
    calls = [event for event in events if event["action"] is not None]
    timestamps = non_null_values(calls, "timestamp")
    starts = len(filter_by_action(calls, "StartTransaction"))
    stops = len(filter_by_action(calls, "StopTransaction"))
    return {
        "calls": len(calls),
        "chargers": len(set(non_null_values(calls, "charger_id"))),
        "connectors": ",".join(
            map(str, sorted(set(non_null_values(calls, "connector_id"))))
        ),
        "first_time": min(timestamps, default=None),
        "last_time": max(timestamps, default=None),
        "span_days": (
            basics.round_exact(seconds(min(timestamps), max(timestamps)) / 86400, 2)
            if timestamps
            else None
        ),
        "starts": starts,
        "stops": stops,
        "delta": starts - stops,
    }


class TrafficResults(basics.ParsedSnapshot):
    def dedup_frames(self):
        return select_event_columns(self.distinct)

    def replay_audit(self):
        rows = []
        for events in group_rows(basics.sort_by_arrival(self.events), "charger_id"):
            frame_groups = group_rows(events, "frame")
            replay_delays = [
                seconds(copies[0]["ingest_ts"], copies[-1]["ingest_ts"])
                for copies in frame_groups
            ]
            rows.append(
                select_columns(
                    events[0],
                    "charger_id",
                    landed=len(events),
                    distinct_frames=len(frame_groups),
                    replays=len(events) - len(frame_groups),
                    max_copies=max(map(len, frame_groups)),
                    max_replay_seconds=max(replay_delays),
                )
            )
        return rows

    def typed_payloads(self):
        time_columns = ("payload_time", "event_time", "sample_time")
        return [
            select_columns(
                e, "event_id", "charger_id", "action", *_FIELDS, *time_columns
            )
            for e in self.events
        ]

    def measurands(self):
        columns = ("event_id", "charger_id", "connector_id", "sample_time", *MEASURANDS)
        return [
            select_columns(event, *columns)
            for event in filter_by_action(self.events, "MeterValues")
        ]

    def flatten_calls(self):
        meter_columns = (
            "timestamp",
            "power_kw",
            "energy_register_kwh",
            "soc_pct",
            "meter_context",
        )
        calls = [event for event in self.events if event["action"] is not None]
        return [
            select_columns(
                call, "event_id", "charger_id", "action", *_FIELDS, *meter_columns
            )
            for call in calls
        ]

    def call_replies(self):
        rows = []
        for messages in group_rows(
            basics.sort_by_arrival(self.events), "charger_id", "unique_id"
        ):
            for position, call in enumerate(messages):
                if call["msg_type"] != 2:
                    continue
                deadline = call["ingest_ts"] + timedelta(seconds=60)
                within_deadline = [
                    m for m in messages[position:] if m["ingest_ts"] <= deadline
                ]
                reply = next(
                    (m for m in within_deadline if m["msg_type"] in (3, 4)), {}
                )
                rows.append(
                    select_columns(
                        call,
                        "event_id",
                        "charger_id",
                        "action",
                        outcome={3: "result", 4: "error", None: "unanswered"}[
                            reply.get("msg_type")
                        ],
                        reply_event_id=reply.get("event_id"),
                        latency_seconds=seconds(
                            call["ingest_ts"], reply.get("ingest_ts")
                        ),
                    )
                )
        return rows

    def latest_event(self):
        return select_event_columns(
            group[-1]
            for group in group_rows(sort_rows(self.events, "event_id"), "charger_id")
        )

    def latest_meter_values(self):
        charger_groups = group_rows(
            sort_rows(filter_by_action(self.events, "MeterValues"), "event_id"),
            "charger_id",
        )
        return [
            select_columns(group[-1], "charger_id", "event_id", "payload", "ingest_ts")
            for group in charger_groups
        ]

    def newest_events(self):
        latest_events = select_event_columns(
            sort_rows(self.events, "event_id", reverse=True)[:50]
        )
        total_rows = len(self.events)
        return [
            row | {"list_position": n, "total_rows": total_rows}
            for n, row in enumerate(latest_events, 1)
        ]

    def fault_events(self):
        columns = ("event_id", "charger_id", "connector_id", "status", "error_code")
        return [
            select_columns(fault, *columns, "fault_time", "day")
            for fault in basics.faults(self.events)
        ]

    def fault_counts(self):
        keys = ("charger_id", "connector_id", "day")
        return [
            select_columns(
                group[0],
                *keys,
                fault_count=len(group),
                distinct_faults=len(group_rows(group, "frame")),
            )
            for group in group_rows(basics.faults(self.events), *keys)
        ]

    def fleet_shape(self):
        calls = [event for event in self.events if event["action"] is not None]
        calls_with_connector = [
            call for call in calls if call["connector_id"] is not None
        ]
        connectors = group_rows(calls_with_connector, "charger_id", "connector_id")
        return [shape(self.events) | {"connectors": len(connectors)}]

    def action_mix(self):
        counts = _count_by_value(self.flatten_calls(), "action", "calls")
        return [
            row
            | {
                "frequency_rank": 1
                + sum(other["calls"] > row["calls"] for other in counts)
            }
            for row in counts
        ]

    def status_mix(self):
        return _count_by_value(
            filter_by_action(self.events, "StatusNotification"),
            "status",
            "notifications",
        )

    def fault_codes(self):
        faulted = [
            e
            for e in filter_by_action(self.events, "StatusNotification")
            if e["status"] == "Faulted"
        ]
        return _count_by_value(faulted, "error_code", "notifications")

    def stop_reasons(self):
        return _count_by_value(
            filter_by_action(self.events, "StopTransaction"), "reason", "stops"
        )

    def context_mix(self):
        return _count_by_value(
            filter_by_action(self.events, "MeterValues"), "meter_context", "frames"
        )

    def measurand_summary(self):
        frames, rows = self.measurands(), []
        for measure in ("power_kw", "energy_register_kwh", "soc_pct"):
            values = non_null_values(frames, measure)
            mean_value, count = mean(values), len(values)
            sum_squared_deviations = sum((value - mean_value) ** 2 for value in values)
            rows.append(
                {
                    "measure": measure,
                    "value_count": count,
                    "null_count": len(frames) - count,
                    "mean_value": mean_value,
                    "stddev_value": (
                        math.sqrt(sum_squared_deviations / (count - 1))
                        if count > 1
                        else None
                    ),
                    "min_value": min(values, default=None),
                    "max_value": max(values, default=None),
                    **{
                        f"p{percent}": percentile(values, percent)
                        for percent in (25, 50, 75)
                    },
                }
            )
        return rows

    def ingest_lag(self):
        calls = [e for e in self.events if e["action"] is not None and e["timestamp"]]
        rows = []
        for day_calls in group_rows(calls, "ingest_day"):
            lags = [seconds(call["timestamp"], call["ingest_ts"]) for call in day_calls]
            content_days = [call["timestamp"].date() for call in day_calls]
            rows.append(
                select_columns(
                    day_calls[0],
                    "ingest_day",
                    calls=len(day_calls),
                    late_calls=sum(
                        day < day_calls[0]["ingest_day"] for day in content_days
                    ),
                    content_days=len(set(content_days)),
                    p50_lag=percentile(lags, 50),
                    p95_lag=percentile(lags, 95),
                    max_lag=max(lags),
                )
            )
        return rows

    def touched_days(self):
        starts = [
            start
            for start in filter_by_action(self.events, "StartTransaction")
            if start["stated_time"]
        ]
        day_pairs = {
            (start["ingest_day"], start["stated_time"].date()) for start in starts
        }
        return [
            {"ingest_day": ingest_day, "content_day": content_day}
            for ingest_day, content_day in day_pairs
        ]

    def archive_days(self):
        return [
            row | {"ingest_day": row["ingest_ts"].date()}
            for row in select_event_columns(self.events)
        ]

    def landing_database(self):
        return select_event_columns(self.events)

    def scan_archive(self):
        boundary_events = filter_by_action(
            self.events, "StartTransaction"
        ) + filter_by_action(self.events, "StopTransaction")
        return select_event_columns(
            e
            for e in boundary_events
            if (self.newest.date() - e["ingest_day"]).days <= 6
        )

    def table_preview(self):
        tables = [
            ("raw_events_archive", self.events, "event_id", "ingest_ts", "payload"),
            ("gold_sessions", self.sessions, "start_event_id", "start_time", "status"),
        ]
        return [
            select_columns(
                row,
                "charger_id",
                row_id=row[key_column],
                row_time=row[time_column],
                detail=row[detail_column],
            )
            | {"table_name": name, "total_rows": len(rows)}
            for name, rows, key_column, time_column, detail_column in tables
            for row in sort_rows(rows, key_column)[:50]
        ]
