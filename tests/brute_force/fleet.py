"""Expected sessions, daily statistics, rollups and live views."""

from datetime import timedelta
from fractions import Fraction

from tests.brute_force import basics
from tests.brute_force.basics import (
    HOUR,
    non_null_values,
    group_rows,
    mean,
    sort_rows,
    select_columns,
    round_exact,
    seconds,
)


def _sum_column(rows, column):
    return sum(non_null_values(rows, column))


def daily(events, sites):
    facts = [s | {"kind": "session"} for s in basics.sessions(events)]
    facts += [
        f | {"kind": "fault"} for f in basics.faults(basics.deduplicate_events(events))
    ]
    facts = [
        fact | {"apart": fact["connector_id"] is None and fact["kind"]}
        for fact in facts
    ]
    rows = []
    for group in group_rows(facts, "charger_id", "connector_id", "day", "apart"):
        sessions = [fact for fact in group if fact["kind"] == "session"]
        rows.append(
            select_columns(
                group[0],
                "charger_id",
                "connector_id",
                "day",
                site_id=sites.get(group[0]["charger_id"]),
                session_count=len(sessions),
                total_energy_kwh=round_exact(
                    _sum_column(sessions, "total_energy_kwh"), 3
                ),
                avg_power=round_exact(mean(non_null_values(sessions, "avg_power")), 2),
                peak_power=max(non_null_values(sessions, "peak_power"), default=None),
                seconds_in_session=(
                    _sum_column(sessions, "duration") if sessions else None
                ),
                utilization_pct=round_exact(_sum_column(sessions, "duration") / 864, 2),
                fault_count=len(group) - len(sessions),
            )
        )
    return rows


def aggregate_by_charger(daily_rows):
    sum_columns = (
        "session_count",
        "total_energy_kwh",
        "seconds_in_session",
        "fault_count",
    )
    return [
        select_columns(
            group[0],
            "charger_id",
            "site_id",
            "day",
            connector_id=0,
            peak_power=max(non_null_values(group, "peak_power"), default=None),
            **{name: _sum_column(group, name) for name in sum_columns},
            **{
                name: round_exact(mean(non_null_values(group, name)), 2)
                for name in ("avg_power", "utilization_pct")
            },
        )
        for group in group_rows(daily_rows, "charger_id", "day")
    ]


def expand_by_grain(rows, date_column="day"):
    return [
        row | {"grain": grain, "period": row[date_column].isoformat()[:length]}
        for row in rows
        for grain, length in (("day", 10), ("month", 7))
    ]


def ranking(daily_rows, *key_columns):
    totals = [
        select_columns(
            group[0],
            "grain",
            "period",
            *key_columns,
            energy_kwh=round_exact(_sum_column(group, "total_energy_kwh"), 2),
            avg_utilization_pct=round_exact(
                mean(non_null_values(group, "utilization_pct")), 2
            ),
            sessions=_sum_column(group, "session_count"),
            faults=_sum_column(group, "fault_count"),
        )
        for group in group_rows(expand_by_grain(daily_rows), "period", *key_columns)
    ]
    return [
        row
        | {
            "energy_rank": 1
            + sum(other["energy_kwh"] > row["energy_kwh"] for other in period_rows)
        }
        for period_rows in group_rows(totals, "period")
        for row in period_rows
    ]


def filter_live_window(events):
    max_ingest_ts = max(non_null_values(events, "ingest_ts"), default=None)
    return [event for event in events if event["ingest_ts"] >= max_ingest_ts - HOUR]


def get_latest_readings(events):
    rows = []
    for charger_events in group_rows(basics.sort_by_arrival(events), "charger_id"):
        meter_events = basics.filter_by_action(charger_events, "MeterValues")
        latest = {
            name: (non_null_values(meter_events, name) or [None])[-1]
            for name in ("power_kw", "soc_pct")
        }
        rows.append(
            select_columns(
                charger_events[-1],
                "charger_id",
                last_seen=charger_events[-1]["ingest_ts"],
                **latest,
            )
        )
    return rows


def overview(events):
    live_events = filter_live_window(events)
    now, rows = basics.clock(live_events), []
    active_sessions = [
        session
        for session in basics.sessions(live_events)
        if session["status"] == "active"
    ]
    for charger in get_latest_readings(live_events):
        for session in [
            s for s in active_sessions if s["charger_id"] == charger["charger_id"]
        ] or [None]:
            rows.append(
                select_columns(
                    charger,
                    "charger_id",
                    "last_seen",
                    in_session=session is not None,
                    start_event_id=session and session["start_event_id"],
                    current_power_kw=session and charger["power_kw"],
                    soc_pct=session and charger["soc_pct"],
                    energy_kwh_so_far=session
                    and round_exact(session["total_energy_kwh"], 2),
                    session_minutes=session
                    and _duration_minutes(session["start_time"], now),
                )
            )
    return rows


def _duration_minutes(start, end):
    return round_exact(Fraction(int(seconds(start, end)), 60), 1)


class FleetResults(basics.ParsedSnapshot):
    def transaction_links(self):
        columns = (
            "event_id",
            "charger_id",
            "transaction_id",
            "connector_id",
            "ingest_ts",
        )
        return [
            select_columns(link, *columns)
            for link in basics.trace_session_frames(self.events)[1]
        ]

    def session_frames(self):
        columns = ("event_id", "charger_id", "action", "connector_id", "start_event_id")
        return [
            select_columns(frame, *columns)
            for frame in basics.trace_session_frames(self.events)[0]
        ]

    def transaction_balance(self):
        rows = []
        for frames in group_rows(self.session_frames(), "charger_id"):
            starts, stops = (
                basics.filter_by_action(frames, f"{prefix}Transaction")
                for prefix in ("Start", "Stop")
            )
            closed_start_ids = set(non_null_values(stops, "start_event_id"))
            latest_start_ids = {
                group[-1]["event_id"] for group in group_rows(starts, "connector_id")
            }
            orphans = [frame for frame in frames if frame["start_event_id"] is None]
            rows.append(
                select_columns(
                    frames[0],
                    "charger_id",
                    starts=len(starts),
                    stops=len(stops),
                    delta=len(starts) - len(stops),
                    completed=len(closed_start_ids),
                    superseded=len(
                        set(non_null_values(starts, "event_id"))
                        - closed_start_ids
                        - latest_start_ids
                    ),
                    still_open=len(latest_start_ids - closed_start_ids),
                    orphan_stops=len(
                        basics.filter_by_action(orphans, "StopTransaction")
                    ),
                    orphan_meter_values=len(
                        basics.filter_by_action(orphans, "MeterValues")
                    ),
                )
            )
        return rows

    def build_sessions(self):
        return basics.select_session_columns(self.sessions)

    def build_session_readings(self):
        return basics.readings(self.sessions)

    def export_sessions_json(self):
        columns = (
            "session_id",
            "charger_id",
            "status",
            "start_time",
            "end_time",
            "duration",
        )
        return [
            select_columns(
                session, *columns, "total_energy_kwh", "event_count", energy_unit="kWh"
            )
            for session in self.sessions
        ]

    def fleet_slice(self):
        return [
            session
            for session in self.build_sessions()
            if session["site_id"] is not None
            and (session["connector_id"], session["status"]) == (1, "completed")
            and session["day"].replace(day=1) == self.newest.date().replace(day=1)
        ]

    def charging_curve(self):
        rows = []
        for curve in group_rows(self.build_session_readings(), "session_id"):
            curve = sort_rows(curve, "timestamp", "event_id")
            for point_no, reading in enumerate(curve, start=1):
                energy_kwh = reading["energy_register_kwh"]
                if energy_kwh is not None:
                    energy_kwh -= non_null_values(curve, "energy_register_kwh")[0]
                columns = ("event_id", "session_id", "timestamp", "power_kw", "soc_pct")
                rows.append(
                    select_columns(
                        reading,
                        *columns,
                        point_no=point_no,
                        cumulative_energy_kwh=energy_kwh,
                    )
                )
        return rows

    def build_daily_stats(self):
        return daily(self.events, self.sites)

    def charger_daily(self):
        return aggregate_by_charger(self.build_daily_stats())

    def charger_ranking(self):
        return ranking(self.charger_daily(), "charger_id")

    def monthly_charger_ranking(self, events=None):
        rows = ranking(
            aggregate_by_charger(daily(events or self.events, {})), "charger_id"
        )
        monthly_rows = [row for row in rows if row.pop("grain") == "month"]
        return [{"month": row.pop("period"), **row} for row in monthly_rows]

    def connector_ranking(self):
        return ranking(self.build_daily_stats(), "charger_id", "connector_id")

    def period_totals(self):
        sum_columns = ("energy_kwh", "sessions", "faults")
        return [
            select_columns(
                group[0],
                "grain",
                "period",
                **{name: _sum_column(group, name) for name in sum_columns},
            )
            for group in group_rows(self.charger_ranking(), "period")
        ]

    def unit_history(self):
        daily_rows = [row | {"connector_id": None} for row in self.charger_daily()]
        daily_rows += [
            row for row in self.build_daily_stats() if row["connector_id"] is not None
        ]
        return [
            select_columns(
                row,
                "charger_id",
                "connector_id",
                "day",
                energy_kwh=round_exact(row["total_energy_kwh"], 2),
                avg_utilization_pct=row["utilization_pct"],
                faults=row["fault_count"],
                total_faults=_sum_column(group, "fault_count"),
            )
            for group in group_rows(daily_rows, "charger_id", "connector_id")
            for row in group
        ]

    def fleet_rollup(self):
        daily_rows = self.charger_daily()
        period_rows = expand_by_grain(daily_rows) + [
            row | {"grain": "all", "period": None} for row in daily_rows
        ]
        keys_by_level = {
            "fleet": (),
            "site": ("site_id",),
            "charger": ("site_id", "charger_id"),
        }
        return [
            {"site_id": None, "charger_id": None}
            | select_columns(
                group[0],
                "grain",
                "period",
                *key_columns,
                place_level=level,
                chargers=len(set(non_null_values(group, "charger_id"))),
                sessions=_sum_column(group, "session_count"),
                energy_kwh=_sum_column(group, "total_energy_kwh"),
                avg_utilization_pct=mean(non_null_values(group, "utilization_pct")),
                faults=_sum_column(group, "fault_count"),
            )
            for level, key_columns in keys_by_level.items()
            for group in group_rows(period_rows, "period", *key_columns)
        ]

    def data_coverage(self):
        rows = self.build_daily_stats()
        days = non_null_values(rows, "day")
        charger_count = len(set(non_null_values(rows, "charger_id")))
        first_day = min(days, default=None)
        last_day = max(days, default=None)
        return [
            {"first_day": first_day, "last_day": last_day, "chargers": charger_count}
        ]

    def dimension_values(self):
        rows = self.build_daily_stats()
        days = {day.isoformat() for day in non_null_values(rows, "day")}
        dimensions = [
            ("day", None, sorted(days, reverse=True)),
            ("month", None, sorted({day[:7] for day in days}, reverse=True)),
            ("charger", None, sorted(set(non_null_values(rows, "charger_id")))),
        ]
        for group in group_rows(rows, "charger_id"):
            dimensions.append(
                (
                    "connector",
                    group[0]["charger_id"],
                    sorted(set(non_null_values(group, "connector_id"))),
                )
            )
        return [
            {
                "dimension": name,
                "charger_id": charger_id,
                "label": str(value),
                "list_position": position,
            }
            for name, charger_id, values in dimensions
            for position, value in enumerate(values, start=1)
        ]

    def recent_window(self):
        return basics.select_event_columns(filter_live_window(self.events))

    def latest_readings(self):
        return get_latest_readings(filter_live_window(self.events))

    def charger_overview(self):
        return overview(self.events)

    def live_sessions(self):
        return basics.select_session_columns(
            basics.sessions(filter_live_window(self.events), self.sites)
        )

    def live_totals(self):
        live_events = filter_live_window(self.events)
        overview_rows = self.charger_overview()
        totals = {
            "window_start": self.newest and self.newest - HOUR,
            "data_clock": basics.clock(live_events),
            "frames": len(live_events),
            "chargers_seen": len({row["charger_id"] for row in overview_rows}),
            "chargers_in_session": len(
                {row["charger_id"] for row in overview_rows if row["in_session"]}
            ),
        }
        return [totals]

    def _archived_sessions(self):
        lag = timedelta(minutes=5)
        return basics.sessions(
            [e for e in self.events if e["ingest_ts"] < self.newest - lag]
        )

    def session_explorer(self):
        sessions = [
            s | {"origin": "live"}
            for s in self.live_sessions()
            if s["status"] == "active"
        ]
        sessions += [
            session | {"origin": "stored"} for session in self._archived_sessions()
        ]
        sessions = sort_rows(
            sort_rows(sessions, "start_time", "start_event_id", reverse=True), "origin"
        )
        columns = ("origin", "start_event_id", "charger_id", "session_id", "status")
        return [
            select_columns(
                row,
                *columns,
                "start_time",
                "end_time",
                "duration",
                "total_energy_kwh",
                list_position=position,
            )
            for group in group_rows(sessions, "charger_id")
            for position, row in enumerate(group, start=1)
        ]

    def freshest_readings(self):
        live_readings = basics.readings(
            basics.sessions(filter_live_window(self.events))
        )
        live_session_ids = set(non_null_values(live_readings, "session_id"))
        stored_readings = basics.readings(self._archived_sessions())
        rows = [row | {"origin": "live"} for row in live_readings]
        rows += [
            row | {"origin": "stored"}
            for row in stored_readings
            if row["session_id"] not in live_session_ids
        ]
        return [select_columns(row, *row.keys() - {"day"}) for row in rows]

    def known_chargers(self):
        stored_ids = set(non_null_values(self.sessions, "charger_id"))
        live_ids = set(non_null_values(filter_live_window(self.events), "charger_id"))
        return [
            {
                "charger_id": charger_id,
                "has_sessions": charger_id in stored_ids,
                "seen_live": charger_id in live_ids,
            }
            for charger_id in stored_ids | live_ids
        ]
