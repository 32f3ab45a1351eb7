"""Expected time series and interval results for connectors and sites."""

from itertools import groupby, pairwise, zip_longest

from tests.brute_force import basics
from tests.brute_force.basics import (
    DAY,
    HOUR,
    non_null_values,
    group_rows,
    filter_by_action,
    mean,
    sort_rows,
    select_columns,
    seconds,
)

_CONNECTOR_KEY = ("charger_id", "connector_id")


def _group_by_connector(events, time_column):
    timestamped_events = [event for event in events if event[time_column] is not None]
    return group_rows(
        sort_rows(timestamped_events, time_column, "event_id"), *_CONNECTOR_KEY
    )


def _find_consecutive_runs(events, key_func):
    """Pair each run of equal keys with the next run's first event, or {} for the last run."""
    runs = [list(run) for _, run in groupby(events, key_func)]
    return zip_longest(runs, [run[0] for run in runs[1:]], fillvalue={})


def _split_interval(start, end, step):
    """Yield (period start, overlap in seconds) for each calendar period the interval overlaps."""
    while start < end:
        period_start = basics.floor_time(start, step)
        yield period_start, seconds(start, min(end, period_start + step))
        start = period_start + step


class TimelineResults(basics.ParsedSnapshot):
    def _lasting_sessions(self):
        return [session for session in self.sessions if (session["duration"] or 0) > 0]

    def site_hourly_energy(self):
        allocations = [
            select_columns(
                s,
                "site_id",
                hour_start=hour,
                time=overlap,
                kwh=s["total_energy_kwh"] * overlap / s["duration"],
            )
            for s in self._lasting_sessions()
            for hour, overlap in _split_interval(s["start_time"], s["end_time"], HOUR)
        ]
        return [
            select_columns(
                group[0],
                "site_id",
                "hour_start",
                sessions=len(group),
                session_seconds=sum(non_null_values(group, "time")),
                energy_kwh=sum(non_null_values(group, "kwh")),
            )
            for group in group_rows(allocations, "site_id", "hour_start")
        ]

    def site_peak_concurrency(self):
        rows = []
        for site_sessions in group_rows(self._lasting_sessions(), "site_id"):
            concurrency_by_time = {
                time: sum(
                    session["start_time"] <= time < session["end_time"]
                    for session in site_sessions
                )
                for time in sorted(non_null_values(site_sessions, "start_time"))
            }
            peak_time = max(concurrency_by_time, key=concurrency_by_time.get)
            rows.append(
                select_columns(
                    site_sessions[0],
                    "site_id",
                    sessions=len(site_sessions),
                    peak_sessions=concurrency_by_time[peak_time],
                    peak_time=peak_time,
                )
            )
        return rows

    def energy_estimate(self):
        power_readings = [
            e
            for e in filter_by_action(self.events, "MeterValues")
            if e["power_kw"] is not None
        ]
        rows = []
        for group in _group_by_connector(power_readings, "timestamp"):
            samples = group[:60]
            hours = seconds(samples[0]["timestamp"], samples[-1]["timestamp"]) / 3600
            avg_power_kw = mean(non_null_values(samples, "power_kw"))
            metrics = {
                "duration_hours": hours,
                "avg_power_kw": avg_power_kw,
                "estimated_kwh": avg_power_kw * hours,
            }
            rows.append(
                select_columns(
                    group[0], *_CONNECTOR_KEY, samples=len(samples), **metrics
                )
            )
        return rows

    def energy_cross_check(self):
        rows = []
        for session in (session for session in self.sessions if session["end_time"]):
            register_values = non_null_values(session["meters"], "energy_register_kwh")
            power_readings = [
                reading
                for reading in session["meters"]
                if reading["power_kw"] is not None
            ]
            trapezoid_areas = [
                (a["power_kw"] + b["power_kw"])
                * seconds(a["sample_time"], b["sample_time"])
                / 7200
                for a, b in pairwise(
                    sort_rows(power_readings, "sample_time", "event_id")
                )
            ]
            metered_kwh = (
                register_values[-1] - register_values[0]
                if len(register_values) > 1
                else None
            )
            estimated_kwh = (
                session["avg_power"] * session["duration"] / 3600
                if power_readings
                else None
            )
            rows.append(
                select_columns(
                    session,
                    "start_event_id",
                    "charger_id",
                    register_kwh=metered_kwh,
                    mean_power_kwh=estimated_kwh,
                    integral_kwh=sum(trapezoid_areas) if trapezoid_areas else None,
                    estimate_ratio=(
                        estimated_kwh / metered_kwh
                        if power_readings and (metered_kwh or 0) > 0
                        else None
                    ),
                )
            )
        return rows

    def register_resets(self):
        register_column = "energy_register_kwh"
        readings = [
            event
            for event in filter_by_action(self.distinct, "MeterValues")
            if event[register_column] is not None
        ]
        return [
            select_columns(
                current,
                "event_id",
                *_CONNECTOR_KEY,
                "sample_time",
                register_kwh=current[register_column],
            )
            | {
                "previous_time": previous["sample_time"],
                "previous_kwh": previous[register_column],
            }
            for group in _group_by_connector(readings, "sample_time")
            for previous, current in pairwise(group)
            if current[register_column] < previous[register_column]
        ]

    def gap_sessions(self):
        sessions = []
        for group in _group_by_connector(
            filter_by_action(self.distinct, "MeterValues"), "sample_time"
        ):
            sessions.append(group[:1])
            for previous, current in pairwise(group):
                if current["sample_time"] - previous["sample_time"] > HOUR:
                    sessions.append([])
                sessions[-1].append(current)
        return [
            select_columns(
                readings[0],
                *_CONNECTOR_KEY,
                start_time=readings[0]["sample_time"],
                end_time=readings[-1]["sample_time"],
                frames=len(readings),
                peak_power=max(non_null_values(readings, "power_kw"), default=None),
                energy_kwh=(
                    max(register_values[-1] - register_values[0], 0)
                    if register_values
                    else None
                ),
            )
            for readings in sessions
            for register_values in [non_null_values(readings, "energy_register_kwh")]
        ]

    def inferred_session_ends(self):
        end_status_events = [
            event | {"time": event["payload_time"], "rank": 0, "source": "status"}
            for event in filter_by_action(self.events, "StatusNotification")
            if event["status"] in ("Available", "Finishing", "Faulted")
            and event["payload_time"]
        ]
        starts = [
            s | {"time": s["start_time"], "rank": 1, "source": "next_start"}
            for s in self.sessions
        ]
        rows = []
        for timeline in group_rows(
            sort_rows(end_status_events + starts, "time", "rank"), *_CONNECTOR_KEY
        ):
            for session in (
                row for row in timeline if row["rank"] and row["end_time"] is None
            ):
                end_event = next(
                    (row for row in timeline if row["time"] > session["time"]), {}
                )
                rows.append(
                    select_columns(
                        session, "start_event_id", *_CONNECTOR_KEY, "start_time"
                    )
                    | {
                        "inferred_end": end_event.get("time"),
                        "end_source": end_event.get("source"),
                    }
                    | {
                        "inferred_duration": seconds(
                            session["time"], end_event.get("time")
                        )
                    }
                )
        return rows

    def status_intervals(self):
        status_events = [
            e
            for e in filter_by_action(self.distinct, "StatusNotification")
            if e["status"] is not None
        ]
        return [
            select_columns(
                run[0],
                "event_id",
                *_CONNECTOR_KEY,
                "status",
                from_time=run[0]["payload_time"],
                to_time=next_event.get("payload_time"),
                next_status=next_event.get("status"),
                notifications=len(run),
            )
            for group in _group_by_connector(status_events, "payload_time")
            for run, next_event in _find_consecutive_runs(
                group, lambda event: event["status"]
            )
        ]

    def status_transitions(self):
        closed_intervals = [
            row for row in self.status_intervals() if row["next_status"] is not None
        ]
        return [
            select_columns(
                transition_rows[0],
                "status",
                "next_status",
                transitions=len(transition_rows),
                share=len(transition_rows) / len(status_rows),
                mean_seconds=mean(
                    [
                        seconds(row["from_time"], row["to_time"])
                        for row in transition_rows
                    ]
                ),
            )
            for status_rows in group_rows(closed_intervals, "status")
            for transition_rows in group_rows(status_rows, "next_status")
        ]

    def connector_availability(self):
        now = basics.clock(self.events)
        daily_segments = [
            select_columns(
                row, *_CONNECTOR_KEY, "status", day=day_start.date(), time=overlap
            )
            for row in self.status_intervals()
            for day_start, overlap in _split_interval(
                row["from_time"], row["to_time"] or now, DAY
            )
        ]
        rows = []
        for group in group_rows(daily_segments, *_CONNECTOR_KEY, "day"):
            known_seconds = sum(non_null_values(group, "time"))
            down_seconds = sum(
                row["time"]
                for row in group
                if row["status"] in ("Faulted", "Unavailable")
            )
            rows.append(
                select_columns(
                    group[0],
                    *_CONNECTOR_KEY,
                    "day",
                    known_seconds=known_seconds,
                    down_seconds=down_seconds,
                )
                | {
                    "availability_pct": 100
                    * (known_seconds - down_seconds)
                    / known_seconds
                }
            )
        return rows

    def fault_episodes(self):
        return [
            select_columns(
                run[0],
                "event_id",
                *_CONNECTOR_KEY,
                "error_code",
                start_time=run[0]["stated_time"],
                reports=len(run),
                cleared_time=next_event.get("stated_time"),
                seconds_to_clear=seconds(
                    run[0]["stated_time"], next_event.get("stated_time")
                ),
            )
            for group in _group_by_connector(
                filter_by_action(self.distinct, "StatusNotification"), "stated_time"
            )
            for run, next_event in _find_consecutive_runs(group, basics.is_fault)
            if basics.is_fault(run[0])
        ]

    def session_faults(self):
        faults = [
            fault
            for fault in basics.faults(self.distinct)
            if fault["connector_id"] is not None
        ]
        return [
            select_columns(session, "start_event_id", "charger_id", "stop_reason")
            | select_columns(fault, "error_code", fault_event_id=fault["event_id"])
            | {"seconds_before_end": seconds(fault["fault_time"], session["end_time"])}
            for session in self.sessions
            if session["end_time"]
            for fault in faults
            if fault["charger_id"] == session["charger_id"]
            and fault["connector_id"] in (0, session["connector_id"])
            and session["start_time"] <= fault["fault_time"] <= session["end_time"]
        ]
