"""Tests for the pipeline cycle, session audit, published history and dashboard on stored tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from plugtrace.operators.revisions import get_stats_as_of
from plugtrace.plans import cycle, dashboard, gold
from plugtrace.plans.archive import archive_days
from plugtrace.plans.landing import land_events
from plugtrace.plans.publishing import publish_daily_stats
from plugtrace.sources import files
from plugtrace.sources.marks import DurableRecord
from plugtrace.sources.tables import Table
from tests.brute_force import basics, operations
from tests.compare import assert_rows, data_files, collect_sorted_tuples, values
from tests.crashes import crash_in
from tests.test_streaming import assert_equal_to_full_build
from tests.traffic import Log, at, make_dataframe

MINUTES_PER_DAY = 1440
DAYS = [at(day * MINUTES_PER_DAY).date() for day in range(5)]


def test_cycle_resumes_after_crashes_without_rewriting_other_partitions(
    spark, warehouse
):
    log, now = Log(), at(3 * MINUTES_PER_DAY + 1)
    for day in range(4):
        log.start(day * MINUTES_PER_DAY, 1, transaction=day)
        log.meter(day * MINUTES_PER_DAY + 1, power_kw=7)
        log.stop(day * MINUTES_PER_DAY + 60, day)
    events = make_dataframe(spark, log.rows)
    tables = warehouse.archive, warehouse.sessions, warehouse.readings, warehouse.daily
    assert cycle.run_cycle(warehouse, events, now=at(MINUTES_PER_DAY + 1)) == 2
    first_day_files = [data_files(table, DAYS[0]) for table in tables]

    for crash_point in [
        (files, "publish", 1),
        (Table, "rebuild"),
        (Table, "clear_all"),
    ]:
        with crash_in(*crash_point):
            cycle.run_cycle(warehouse, events, now=now)
    cycle.run_cycle(warehouse, events, now=now)
    ingested_rows = [row for row in log.rows if row["ingest_ts"] <= now]
    assert_equal_to_full_build(warehouse, ingested_rows)
    assert_rows(
        cycle.summarize_stored_data(warehouse),
        operations.holdings([*map(basics.typed, ingested_rows)], now),
    )
    assert [data_files(table, DAYS[0]) for table in tables] == first_day_files

    files_before = [data_files(table) for table in (warehouse.landing, *tables)]
    assert cycle.run_cycle(warehouse, events, now=now) == 0
    assert [data_files(table) for table in (warehouse.landing, *tables)] == files_before


def test_audit_detects_each_drift_type_without_writing(spark, warehouse):
    log, table = Log(), warehouse.sessions
    for connector in range(1, 5):
        log.start(0, connector)
    archive_days(make_dataframe(spark, log.rows), warehouse.archive)

    def run_audit():
        findings = gold.audit_sessions(warehouse.archive, table)
        return collect_sorted_tuples(
            findings, "start_event_id", "finding", "changed_columns"
        )

    assert (
        run_audit() == [(n, "missing", None) for n in range(1, 5)]
        and not Path(table.path).exists()
    )
    gold.build_sessions(warehouse, warehouse.archive.read())
    assert run_audit() == []
    drifted_columns = {
        "avg_power": expr(
            "CASE start_event_id WHEN 1 THEN 9e-7 WHEN 2 THEN 1e-6 ELSE 0 END"
        ),
        "duration": expr("CASE start_event_id WHEN 2 THEN 0d END"),
        "start_event_id": expr("if(start_event_id = 4, 9, start_event_id)"),
    }
    table.write(table.read().withColumns(drifted_columns))
    assert run_audit() == [
        (2, "stale", "duration,avg_power"),
        (4, "missing", None),
        (9, "extra", None),
    ]


def test_history_is_published_incrementally_and_preserves_past_versions(
    spark, warehouse
):
    log = Log()
    history = warehouse.daily_history
    expected_by_day = {}

    def publish_and_verify(*days, last_date=None):
        archive_days(make_dataframe(spark, log.rows), warehouse.archive)
        for day in days:
            ingested_rows = [
                basics.typed(row) for row in log.rows if row["ingest_ts"].date() <= day
            ]
            expected_by_day[day] = operations.compute_published_metrics(ingested_rows)
        publish_daily_stats(warehouse.archive, history, last_date)
        assert_rows(history.read(), operations.build_version_history(expected_by_day))

    log.start(0, 1, transaction=1)
    log.meter(1, power_kw=6)
    start_without_timestamp = log.add(
        2, "StartTransaction", {"connectorId": 1}, "moves"
    )
    log.again(start_without_timestamp, MINUTES_PER_DAY, event_id=0)
    log.stop(2 * MINUTES_PER_DAY, 1, time=at(30))
    publish_and_verify(*DAYS[:2], last_date=DAYS[1])
    publish_and_verify(DAYS[2])

    log.status(5, "Faulted", "OtherError", charger="turns up in an old day")
    log.status(2 * MINUTES_PER_DAY + 5, "Faulted", "OtherError", time=at(9))
    log.start(4 * MINUTES_PER_DAY, charger="moves", time=at(7))
    with crash_in(DurableRecord, "write"):
        publish_and_verify()
    publish_and_verify(DAYS[2], DAYS[4])
    for day, rows in expected_by_day.items():
        assert_rows(get_stats_as_of(history.read(), day), rows)

    files_before = data_files(history)
    publish_and_verify(last_date=DAYS[0])
    publish_and_verify()
    assert data_files(history) == files_before


def test_dashboard_treats_missing_tables_as_empty_and_applies_filters(spark, warehouse):
    assert dashboard.live_charging_curve(warehouse).count() == 0
    assert values(dashboard.headlines(warehouse), "section") == ["coverage", "live"]
    log = Log()
    for charger in ("a", "b"):
        log.start(0, charger=charger, time=at(-50 * (charger == "a")))
        log.meter(1, charger=charger, energy_register_kwh=4)
    log.tick(20, "clock")
    land_events(warehouse, make_dataframe(spark, log.rows), "all")

    def collect_curves(**filters):
        curves = dashboard.live_charging_curve(warehouse, **filters)
        return collect_sorted_tuples(curves, "charger_id", "origin", "is_current")

    assert collect_curves() == [("b", "live", True)]
    gold.build_sessions(warehouse, make_dataframe(spark, log.rows[:1]))
    assert collect_curves(chargers=["a"]) == [("a", "live", False)]
    assert collect_curves(session_id=f"b|1|{at(0).isoformat()}") == [
        ("b", "live", True)
    ]
    assert values(dashboard.headlines(warehouse, ["newest", "day"]), "item") == list(
        "12345"
    )
    with pytest.raises(ValueError, match="unknown sections: year"):
        dashboard.headlines(warehouse, ["year"])
