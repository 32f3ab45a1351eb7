"""Expected final tables of the streaming jobs."""

from datetime import timedelta
from itertools import pairwise

from tests.brute_force import basics
from tests.brute_force.basics import (
    HOUR,
    sort_by_arrival,
    non_null_values,
    group_rows,
    mean,
    select_columns,
)
from tests.brute_force.fleet import get_latest_readings


class StreamResults(basics.ParsedSnapshot):
    def refresh_sessions(self):
        return self.build_sessions()

    def refresh_daily_stats(self):
        return self.build_daily_stats()

    def stream_sessions(self):
        arrival_order = ("ingest_ts", "event_id")
        return basics.select_session_columns(
            basics.sessions(self.events, self.sites, arrival_order)
        )

    def _fresh(self):
        return [
            current
            for occurrences in group_rows(sort_by_arrival(self.events), "frame")
            for previous, current in pairwise([None, *occurrences])
            if previous is None or current["ingest_ts"] - previous["ingest_ts"] > HOUR
        ]

    def _with_sites(self, rows):
        return [row | {"site_id": self.sites.get(row["charger_id"])} for row in rows]

    def stream_dedup(self):
        return basics.select_event_columns(self._fresh())

    def stream_latest_readings(self):
        return get_latest_readings(self.events)

    def stream_daily_faults(self):
        keys = ("site_id", "day", "error_code")
        return [
            select_columns(
                group[0],
                *keys,
                faults=len(group),
                last_fault_time=max(non_null_values(group, "fault_time"))
            )
            for group in group_rows(
                self._with_sites(basics.faults(self.distinct)), *keys
            )
        ]

    def stream_site_load(self):
        samples = [
            event | {"window_start": basics.floor_time(event["sample_time"], HOUR / 4)}
            for event in self._with_sites(
                basics.filter_by_action(self._fresh(), "MeterValues")
            )
            if event["power_kw"] is not None
        ]
        rows = []
        for window_samples in group_rows(samples, "site_id", "window_start"):
            connector_means = [
                mean(non_null_values(group, "power_kw"))
                for group in group_rows(window_samples, "charger_id", "connector_id")
            ]
            metrics = {
                "samples": len(window_samples),
                "connectors": len(connector_means),
                "load_kw": sum(connector_means),
            }
            rows.append(
                select_columns(window_samples[0], "site_id", "window_start", **metrics)
            )
        return rows

    def stream_unanswered_calls(self):
        unanswered_ids = {
            row["event_id"]
            for row in self.call_replies()
            if row["outcome"] == "unanswered"
        }
        return [
            select_columns(
                call, "event_id", "charger_id", "unique_id", "action", "ingest_ts"
            )
            for call in self.events
            if call["event_id"] in unanswered_ids
            and self.newest - call["ingest_ts"] > timedelta(minutes=1)
        ]

    def stream_silence_alerts(self):
        return [
            select_columns(
                charger_events[0], "charger_id", last_seen=last_seen, back_at=next_seen
            )
            for charger_events in group_rows(self.events, "charger_id")
            for last_seen, next_seen in pairwise(
                [*sorted(non_null_values(charger_events, "ingest_ts")), None]
            )
            if (next_seen or self.newest) - last_seen > 12 * HOUR
        ]
