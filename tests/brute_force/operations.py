"""Expected results of the daily fleet operations, serving and reconciliation jobs."""

import json
from datetime import timedelta
from fractions import Fraction
from itertools import groupby, pairwise

from tests.brute_force import basics, fleet
from tests.brute_force.basics import (
    DAY,
    HOUR,
    sort_by_arrival,
    non_null_values,
    group_rows,
    filter_by_action,
    sort_rows,
    select_columns,
)

MINUTE = timedelta(minutes=1)
METRIC_COLUMNS = ("session_count", "total_energy_kwh", "utilization_pct", "fault_count")
BOOT_FIELDS = {
    "vendor": "chargePointVendor",
    "model": "chargePointModel",
    "firmware": "firmwareVersion",
}


def _get_string_at_path(event, *path):
    try:
        value = json.loads(event["payload"])
    except ValueError:
        return None
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def compute_published_metrics(events):
    rows = fleet.aggregate_by_charger(fleet.daily(events, {}))
    return [select_columns(row, "charger_id", "day", *METRIC_COLUMNS) for row in rows]


def build_version_history(snapshots_by_date):
    """Build SCD Type 2 history per charger and day from the rows published on each date."""
    dates = sorted(snapshots_by_date)
    rows_by_key = {
        (date, r["charger_id"], r["day"]): r
        for date in dates
        for r in snapshots_by_date[date]
    }
    rows = []
    for charger_day in {key[1:] for key in rows_by_key}:
        runs = [
            (row, next(group))
            for row, group in groupby(
                dates, lambda date: rows_by_key.get((date, *charger_day))
            )
        ]
        versions = [
            (row, start, end)
            for (row, start), (_, end) in pairwise([*runs, (None, None)])
            if row
        ]
        rows += [
            row
            | {"version_no": version_no, "valid_from": valid_from, "valid_to": valid_to}
            for version_no, (row, valid_from, valid_to) in enumerate(versions, start=1)
        ]
    return rows


def holdings(events, now):
    sessions = basics.sessions(events)
    daily_rows = fleet.daily(events, {})
    tables = {
        "landing_rows": [event for event in events if event["ingest_ts"] >= now - DAY],
        "archive_rows": events,
        "sessions": sessions,
        "readings": basics.readings(sessions),
    }
    sum_columns = {"energy_kwh": "total_energy_kwh", "faults": "fault_count"}
    return [
        {"charger_id": charger_id}
        | {
            name: non_null_values(rows, "charger_id").count(charger_id)
            for name, rows in tables.items()
        }
        | {
            alias: sum(r[col] for r in daily_rows if r["charger_id"] == charger_id)
            for alias, col in sum_columns.items()
        }
        for charger_id in set(non_null_values(events, "charger_id"))
    ]


class OperationResults(basics.ParsedSnapshot):
    def scheduled_cycle(self):
        run_times = (
            [self.newest - offset for offset in (DAY, MINUTE, timedelta())]
            if self.events
            else []
        )
        return [
            row | {"run_no": run_no}
            for run_no, now in enumerate(run_times, start=1)
            for row in holdings([e for e in self.events if e["ingest_ts"] <= now], now)
        ]

    def daily_stats_history(self):
        dates = set(non_null_values(self.events, "ingest_day"))
        return build_version_history(
            {
                date: compute_published_metrics(
                    [e for e in self.events if e["ingest_day"] <= date]
                )
                for date in dates
            }
        )

    def audit_sessions(self):
        earlier_events = [
            event for event in self.events if event["ingest_day"] < self.newest.date()
        ]
        session_tables = (
            basics.select_session_columns(basics.sessions(earlier_events, self.sites)),
            self.build_sessions(),
        )
        stored, rebuilt = (
            {row["start_event_id"]: row for row in table} for table in session_tables
        )
        pairs = [(stored.get(key), rebuilt.get(key)) for key in stored | rebuilt]
        return [
            select_columns(
                new or old, "start_event_id", "charger_id", "session_id", "day"
            )
            | {
                "finding": "stale" if old and new else "missing" if new else "extra",
                "changed_columns": old
                and new
                and ",".join(name for name in new if old[name] != new[name]),
                "stored_kwh": old and old["total_energy_kwh"],
                "rebuilt_kwh": new and new["total_energy_kwh"],
            }
            for old, new in pairs
            if old != new
        ]

    def live_charging_curve(self):
        origins = {
            (row["session_id"], row["origin"]) for row in self.session_explorer()
        }
        rows = []
        readings = sort_rows(self.freshest_readings(), "timestamp", "event_id")
        for curve in group_rows(readings, "session_id"):
            session_id = curve[0]["session_id"]
            is_current = (session_id, "live") in origins
            is_stored = (session_id, "stored") in origins
            register_values = non_null_values(curve, "energy_register_kwh")
            for point_no, reading in enumerate(
                curve * (is_current or is_stored), start=1
            ):
                register_kwh = reading["energy_register_kwh"]
                rows.append(
                    select_columns(reading, *reading.keys() - {"connector_id"})
                    | {"point_no": point_no, "is_current": is_current}
                    | {
                        "cumulative_energy_kwh": (
                            None
                            if register_kwh is None
                            else register_kwh - register_values[0]
                        )
                    }
                )
        return rows

    def stored_headlines(self):
        archived = type(self)(self.folder)
        archived.events = [
            e for e in self.events if e["ingest_ts"] < self.newest - 5 * MINUTE
        ]
        (coverage,), (live_totals,) = archived.data_coverage(), self.live_totals()
        period_totals = archived.period_totals()
        latest_events = self.newest_events()
        rows = [
            *(
                {"section": row.pop("grain"), "item": row.pop("period")} | row
                for row in period_totals
            ),
            {"section": "coverage", "item": "all"} | coverage,
            select_columns(
                live_totals,
                "chargers_seen",
                "chargers_in_session",
                section="live",
                item="all",
            ),
            *(
                {"section": "newest", "item": str(row.pop("list_position"))} | row
                for row in latest_events
            ),
        ]
        return [
            {name: row.get(name) for other in rows for name in other} for row in rows
        ]

    def charge_attempts(self):
        energy_by_start_id = {
            s["start_event_id"]: s["total_energy_kwh"] for s in self.sessions
        }
        rows = []
        for frames in group_rows(sort_by_arrival(self.distinct), "charger_id"):
            attempts = [
                f for f in filter_by_action(frames, "Authorize") if f["msg_type"] == 2
            ]
            tag_events = sort_by_arrival(
                attempts + filter_by_action(frames, "StartTransaction")
            )
            for attempt in attempts:
                attempt_ts, id_tag = attempt["ingest_ts"], _get_string_at_path(
                    attempt, "idTag"
                )
                reply_statuses = [
                    _get_string_at_path(frame, "idTagInfo", "status")
                    for frame in frames[frames.index(attempt) :]
                    if frame["msg_type"] in (3, 4)
                    and frame["unique_id"] == attempt["unique_id"]
                    and frame["ingest_ts"] <= attempt_ts + MINUTE
                ]
                later_event_ids = [
                    event["event_id"]
                    for event in tag_events[tag_events.index(attempt) + 1 :]
                    if event["ingest_ts"] <= attempt_ts + HOUR
                    and id_tag is not None
                    and _get_string_at_path(event, "idTag") == id_tag
                ]
                decision = next(iter(reply_statuses), None)
                next_event_id = next(iter(later_event_ids), None)
                outcome = {"Accepted": "not_started", None: "undecided"}.get(
                    decision, "refused"
                )
                if next_event_id in energy_by_start_id:
                    outcome = (
                        "charged"
                        if (energy_by_start_id[next_event_id] or 0) > 0
                        else "started"
                    )
                rows.append(
                    select_columns(
                        attempt,
                        "event_id",
                        "charger_id",
                        id_tag=id_tag,
                        decision=decision,
                    )
                    | {
                        "start_event_id": (
                            next_event_id
                            if next_event_id in energy_by_start_id
                            else None
                        )
                    }
                    | {
                        "energy_kwh": energy_by_start_id.get(next_event_id),
                        "outcome": outcome,
                    }
                )
        return rows

    def firmware_reliability(self):
        sessions_by_start_id = {s["start_event_id"]: s for s in self.sessions}
        enriched_frames = []
        for frames in group_rows(sort_by_arrival(self.distinct), "charger_id"):
            boot_info = dict.fromkeys(BOOT_FIELDS)
            for frame in frames:
                if frame["action"] == "BootNotification":
                    boot_info = {
                        name: _get_string_at_path(frame, field)
                        for name, field in BOOT_FIELDS.items()
                    }
                enriched_frames.append(frame | boot_info)
        rows = []
        for frames in group_rows(enriched_frames, *BOOT_FIELDS):
            sessions = [
                sessions_by_start_id[f["event_id"]]
                for f in filter_by_action(frames, "StartTransaction")
            ]
            fault_count = len(basics.faults(frames))
            rows.append(
                select_columns(
                    frames[0],
                    *BOOT_FIELDS,
                    chargers=len(set(non_null_values(frames, "charger_id"))),
                    boots=len(filter_by_action(frames, "BootNotification")),
                    sessions=len(sessions),
                    unclosed_sessions=len(sessions)
                    - len(non_null_values(sessions, "end_time")),
                    energy_kwh=sum(non_null_values(sessions, "total_energy_kwh")),
                    faults=fault_count,
                    faults_per_100_sessions=(
                        Fraction(100 * fault_count, len(sessions)) if sessions else None
                    ),
                )
            )
        return rows

    def meter_balance(self):
        readings = [
            frame
            for frame in filter_by_action(
                basics.trace_session_frames(self.events)[0], "MeterValues"
            )
            if frame["energy_register_kwh"] is not None
            and (frame["connector_id"] or 0) > 0
        ]
        categories = ("in_session_kwh", "between_sessions_kwh", "sessionless_kwh")
        deltas = []
        for connector_readings in group_rows(readings, "charger_id", "connector_id"):
            for previous, current in pairwise(connector_readings):
                start_ids = {previous["start_event_id"], current["start_event_id"]}
                delta_kwh = (
                    current["energy_register_kwh"] - previous["energy_register_kwh"]
                )
                category = categories[2 if None in start_ids else len(start_ids) - 1]
                day = current["sample_time"].date()
                deltas.append(
                    current | {"day": day, "step": delta_kwh, "part": category}
                )
        return [
            select_columns(
                group[0],
                "charger_id",
                "connector_id",
                "day",
                falls=sum(d["step"] < 0 for d in group),
            )
            | {"metered_kwh": sum(max(d["step"], 0) for d in group)}
            | {
                category: sum(max(d["step"], 0) for d in group if d["part"] == category)
                for category in categories
            }
            for group in group_rows(deltas, "charger_id", "connector_id", "day")
        ]
