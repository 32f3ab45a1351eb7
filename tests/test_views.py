"""Tests for the live and explorer view options."""

from datetime import date

import pytest

from plugtrace.operators.explorer import fleet_slice, preview_table
from plugtrace.operators.live import charger_overview, live_totals
from plugtrace.schemas import SESSIONS
from tests.compare import collect_sorted_tuples, values
from tests.traffic import Log, make_dataframe


@pytest.fixture(scope="module")
def events(spark):
    log = Log()
    log.start(0, 1)
    log.start(20, 2)
    log.meter(21, 2, power_kw=50, soc_pct=40, energy_register_kwh=10)
    log.meter(22, 2, power_kw=45, energy_register_kwh=11.005)
    log.tick(30, "idle")
    return make_dataframe(spark, log.rows)


def test_filtered_overview_uses_fleet_wide_reference_time(events):
    overview_df = charger_overview(events, window_minutes=10, chargers=["c1"])
    columns = (
        "charger_id",
        "session_minutes",
        "current_power_kw",
        "soc_pct",
        "energy_kwh_so_far",
    )
    assert collect_sorted_tuples(overview_df, *columns) == [("c1", 10, 45, 40, 1.0)]


def test_charger_with_two_active_sessions_is_counted_once(events):
    assert collect_sorted_tuples(
        live_totals(events), "frames", "chargers_seen", "chargers_in_session"
    ) == [(5, 2, 1)]


@pytest.mark.parametrize(
    "choices, expected",
    [
        ({}, ["a", "b", "c"]),
        ({"chargers": []}, []),
        ({"chargers": ["c1"], "connector": 0}, ["a"]),
        ({"status": "active"}, ["b", "c"]),
        ({"session_id": "b"}, ["b"]),
        ({"day": date(2026, 4, 1)}, ["b"]),
        ({"month": "2026-04"}, ["b", "c"]),
    ],
)
def test_fleet_slice_applies_filters(spark, choices, expected):
    columns = ("session_id", "charger_id", "connector_id", "status", "day")
    rows = [
        ("a", "c1", 0, "completed", date(2026, 3, 31)),
        ("b", "c1", None, "active", date(2026, 4, 1)),
        ("c", "C1", 0, "active", date(2026, 4, 30)),
    ]
    sessions_df = make_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], SESSIONS
    )
    assert values(fleet_slice(sessions_df, **choices), "session_id") == expected


@pytest.mark.parametrize("rows", [4, 501])
def test_preview_rejects_out_of_range_row_count(events, rows):
    with pytest.raises(ValueError, match="5 to 500"):
        preview_table(events, "event_id", rows)
