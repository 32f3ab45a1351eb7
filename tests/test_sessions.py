"""Example-based and property-based tests for session reconstruction."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plugtrace.operators.faults import distinct_faults
from plugtrace.operators.fleet import charger_ranking, compute_daily_stats
from plugtrace.operators.sessions import reconstruct_sessions
from plugtrace.runtime import settle
from plugtrace.schemas import CHARGER_SITES
from tests.brute_force import basics
from tests.compare import assert_rows, collect_rows, collect_sorted_tuples
from tests.traffic import NOON, Log, at, make_dataframe


def make_example_sessions():
    """Build example events with one charger per scenario, named after that scenario."""
    log = Log()

    log.start(0, 1, 7, "metered")
    log.meter(10, 1, "metered", power_kw=10, energy_register_kwh=30850.873)
    log.meter(20, 1, "metered", power_kw=30, energy_register_kwh=30863.218)
    log.stop(30, 7, "metered")

    for charger, end_minute in (("estimated", 60), ("backwards", -30)):
        log.start(0, 1, 7, charger)
        log.meter(10, 1, charger, power_kw=7)
        log.stop(60, 7, charger, time=at(end_minute))

    log.start(0, 1, 7, "reset")
    log.meter(10, 1, "reset", energy_register_kwh=500)
    log.meter(20, 1, "reset", energy_register_kwh=1)

    log.start(0, 1, 7, "interleaved")
    log.start(1, 2, 8, "interleaved")
    log.stop(5, 8, "interleaved")
    log.stop(9, 7, "interleaved")

    log.start(0, 1, None, "unlinked")
    log.stop(5, 7, "unlinked")

    log.start(0, 1, 7, "stale stop")
    log.start(1, 1, 8, "stale stop")
    log.stop(5, 7, "stale stop")

    log.meter(0, 1, "strays", power_kw=1)
    log.start(1, 1, 7, "strays")
    log.stop(2, 7, "strays")
    log.meter(3, 1, "strays", power_kw=1)
    log.stop(4, 7, "strays")

    log.start(0, None, 7, "no connector", time=NOON.replace(microsecond=500))
    log.stop(5, 99, "no connector")

    original_start = log.start(0, 1, 7, "replayed")
    log.stop(5, 7, "replayed")
    reordered_payload = dict(reversed(json.loads(original_start["payload"]).items()))
    log.again(original_start, 9, payload=json.dumps(reordered_payload, indent=2))

    log.start(40, 1, None, "just active")
    log.start(40, 1, None, "just incomplete", time=at(40 - 1 / 60_000_000))
    log.tick(100, "clock")
    return log.rows


@pytest.fixture(scope="module")
def examples(spark):
    sessions = reconstruct_sessions(make_dataframe(spark, make_example_sessions()))
    return collect_rows(sessions.orderBy("start_event_id"))


@pytest.mark.parametrize(
    "charger, expected",
    [
        (
            "metered",
            {"total_energy_kwh": [12.345], "avg_power": [20], "peak_power": [30]},
        ),
        (
            "metered",
            {"session_id": ["metered|1|2026-03-30T12:00:00+00:00"], "event_count": [4]},
        ),
        (
            "estimated",
            {"total_energy_kwh": [7], "duration": [3600], "status": ["completed"]},
        ),
        ("backwards", {"total_energy_kwh": [-3.5], "duration": [-1800]}),
        ("reset", {"total_energy_kwh": [0], "duration": [None], "avg_power": [0]}),
        ("interleaved", {"connector_id": [1, 2], "end_time": [at(9), at(5)]}),
        (
            "unlinked",
            {"end_time": [None], "total_energy_kwh": [None], "stop_reason": [None]},
        ),
        ("stale stop", {"end_time": [None, at(5)], "stop_reason": [None, "Local"]}),
        ("strays", {"event_count": [2], "end_time": [at(2)], "total_energy_kwh": [0]}),
        (
            "no connector",
            {"session_id": ["no connector|None|2026-03-30T12:00:00.000500+00:00"]},
        ),
        ("no connector", {"end_time": [at(5)]}),
        ("replayed", {"status": ["completed"]}),
        ("just active", {"status": ["active"]}),
        ("just incomplete", {"status": ["incomplete"]}),
    ],
)
def test_example_sessions_match_expected_values(examples, charger, expected):
    charger_sessions = [
        session for session in examples if session["charger_id"] == charger
    ]
    assert {
        column: [session[column] for session in charger_sessions] for column in expected
    } == expected


def test_current_time_and_active_window_are_configurable(spark):
    log = Log()
    log.start(0, 1)
    log.start(6, 2)
    sessions = reconstruct_sessions(
        make_dataframe(spark, log.rows), now=at(10), active_seconds=300
    )
    assert collect_sorted_tuples(sessions, "connector_id", "status") == [
        (1, "incomplete"),
        (2, "active"),
    ]


_STEPS = st.tuples(
    st.sampled_from("SSMMMXR"), st.sampled_from([1, 2, None]), st.integers(1, 3)
)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.lists(_STEPS, min_size=4, max_size=25), min_size=30, max_size=30))
def test_sessions_ignore_duplicates_and_row_order(spark, scripts):
    log = Log()
    for charger, steps in enumerate(scripts):
        for minute, (action, connector, value) in enumerate(steps):
            if action == "S":
                log.start(minute, connector, value, str(charger))
            elif action == "M":
                log.meter(
                    minute,
                    connector,
                    str(charger),
                    power_kw=value,
                    energy_register_kwh=value,
                )
            elif action == "X":
                log.stop(minute, value, str(charger))
            else:
                log.tick(minute * 5, str(charger))
    expected = basics.select_session_columns(
        basics.sessions([basics.typed(row) for row in log.rows])
    )
    for row in list(log.rows):
        log.again(row, 3)
    random.Random(0).shuffle(log.rows)
    assert_rows(reconstruct_sessions(make_dataframe(spark, log.rows)), expected)


@pytest.fixture(scope="module")
def daily(spark):
    log = Log()
    log.start(0, 1, 7)
    log.meter(1, 1, power_kw=2.675)
    log.stop(30 * 60, 7)
    log.start(0, None)
    log.again(log.status(5, "Faulted", "GroundFailure"), 3000)
    log.status(5, "Available", "OtherError", connector=None)
    log.status(6, "Faulted", "NoError")
    log.status(3000, "Faulted", "OtherError", charger="c2")
    events = make_dataframe(spark, log.rows)
    sites = make_dataframe(spark, [("c2", "north")], CHARGER_SITES)
    return settle(
        compute_daily_stats(
            reconstruct_sessions(events), distinct_faults(events), sites
        )
    )


def test_daily_statistics(daily):
    columns = ("charger_id", "connector_id", "session_count", "fault_count", "site_id")
    assert collect_sorted_tuples(
        daily, *columns, "avg_power", "utilization_pct", "seconds_in_session"
    ) == [
        ("c1", None, 0, 1, None, None, 0, None),
        ("c1", None, 1, 0, None, 0, 0, 0),
        ("c1", 1, 1, 1, None, 2.68, 125, 108_000),
        ("c2", 1, 0, 1, "north", None, 0, None),
    ]


@pytest.mark.parametrize(
    "period, grain, charger", [("2026-03", "month", "c1"), ("2026-04-01", "day", "c2")]
)
def test_charger_ranking_for_single_period(daily, period, grain, charger):
    ranking = charger_ranking(daily, period)
    assert collect_sorted_tuples(ranking, "grain", "charger_id", "energy_rank") == [
        (grain, charger, 1)
    ]
